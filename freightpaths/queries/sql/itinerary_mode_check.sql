-- Whether each itinerary is well formed and uses trucks only at its ends.
SELECT DISTINCT itinerary_id,
       CASE WHEN stations IS NULL OR modes IS NULL OR len(stations) < 2 OR list_count(stations) < len(stations)
                 OR len(modes) <> len(stations) - 1 OR len([m FOR m IN modes IF m IN ('F', 'T')]) < len(modes)
                THEN 'malformed'
            WHEN list_contains(modes, 'F') AND NOT list_contains(modes[2:-2], 'T') THEN 'ok'
            ELSE 'bad_pattern' END AS verdict,
       CASE WHEN verdict = 'ok' THEN
           CASE modes[1] || modes[-1] WHEN 'FF' THEN 'none' WHEN 'TF' THEN 'front' WHEN 'FT' THEN 'end' ELSE 'both' END
       END AS truck_position
FROM itineraries
