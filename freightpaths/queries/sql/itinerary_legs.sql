-- The legs of well-formed itineraries with their edges' measures.
-- uses: itinerary_mode_check, network_edges
WITH legs AS (
    SELECT DISTINCT itinerary_id, CAST(generate_subscripts(modes, 1) AS INTEGER) AS leg_no,
           unnest(stations[:-2]) AS origin, unnest(stations[2:]) AS dest, unnest(modes) AS mode
    FROM itineraries JOIN itinerary_mode_check USING (itinerary_id)
    WHERE verdict <> 'malformed'
)
SELECT *, bool_and(distance IS NOT NULL) OVER (PARTITION BY itinerary_id) AS complete
FROM legs LEFT JOIN network_edges USING (origin, dest, mode)
