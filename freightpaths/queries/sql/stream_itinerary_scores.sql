-- The accepted itineraries with their scores.
-- uses: itinerary_scores
SELECT DISTINCT itinerary_id, submitted_at, array_to_string(stations, '-') AS route,
       mode, stops, distance, circuity, tot_freq, tot_wb, wb_available
FROM itineraries JOIN itinerary_scores USING (itinerary_id)
WHERE verdict = 'ok'
