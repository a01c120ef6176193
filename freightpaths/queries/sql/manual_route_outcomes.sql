-- What became of each line of the hand-kept route file.
-- uses: manual_route_parse, manual_route_lengths, manual_paths, guide_publish
SELECT line_no, route,
       CASE WHEN status <> 'ok' THEN status
            WHEN circuity IS NULL THEN 'no_distance'
            WHEN max_circuity IS NULL THEN 'no_band'
            WHEN circuity > max_circuity THEN 'too_circuitous'
            WHEN route IN (SELECT route FROM manual_paths) THEN 'added'
            ELSE 'already_found' END AS outcome,
       circuity, priority
FROM manual_route_parse LEFT JOIN manual_route_lengths USING (route) LEFT JOIN guide_publish USING (route)
