-- The flown legs of the well-formed itineraries.
-- uses: itinerary_mode_check
SELECT DISTINCT itinerary_id, CAST(i AS INTEGER) AS leg_no, stations[i] AS origin, stations[i + 1] AS dest, submitted_at
FROM (SELECT *, generate_subscripts(modes, 1) AS i FROM itineraries) JOIN itinerary_mode_check USING (itinerary_id)
WHERE verdict <> 'malformed' AND modes[i] = 'F'
