-- Each itinerary's verdict under all rules, and the scores of those that pass.
-- uses: itinerary_mode_check, itinerary_legs, sequence_verdicts, station_distances
WITH totals AS (
    SELECT itinerary_id, max(mode) AS mode, CAST(count(*) - 1 AS INTEGER) AS stops,
           min(wb_available) AS least_available,
           list_reduce(list(distance ORDER BY leg_no), lambda x, y: x + y) AS distance,
           list_reduce(list(freq ORDER BY leg_no), lambda x, y: x + y) AS tot_freq,
           list_reduce(list(wb ORDER BY leg_no), lambda x, y: x + y) AS tot_wb
    FROM itinerary_legs WHERE complete GROUP BY itinerary_id
), judged AS (
    SELECT itinerary_id, gcd,
           CASE WHEN verdict <> 'ok' THEN verdict
                WHEN NOT valid THEN 'station_rule'
                WHEN max_circuity IS NULL THEN 'no_band'
                WHEN distance IS NULL THEN 'missing_leg'
                WHEN distance / gcd > max_circuity THEN 'too_circuitous'
                ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT itinerary_id, stations, stations[1] AS origin, stations[-1] AS dest FROM itineraries)
    JOIN itinerary_mode_check USING (itinerary_id)
    LEFT JOIN sequence_verdicts USING (stations)
    LEFT JOIN station_distances USING (origin, dest)
    LEFT JOIN totals USING (itinerary_id)
)
SELECT j.itinerary_id, verdict, mode, stops, distance, distance / gcd AS circuity, tot_freq, tot_wb,
       if(mode = 'T', CAST(tot_wb > 0.05 AS INTEGER), least_available) AS wb_available
FROM judged j LEFT JOIN totals t ON t.itinerary_id = if(verdict = 'ok', j.itinerary_id, NULL)
