-- The legs of the published routes with their mode and service.
-- uses: guide_publish, truck_paths, truck_path_candidates, network_edges
WITH routes AS (
    SELECT origin, dest, route, priority, truck_position, string_split(route, '-') AS s,
           CAST(unnest(range(1, len(s))) AS INTEGER) AS leg_no
    FROM guide_publish
    LEFT JOIN (SELECT route, truck_position FROM truck_path_candidates SEMI JOIN truck_paths USING (route))
        USING (route)
), legs AS (
    SELECT origin, dest, route, priority, leg_no, s[leg_no] AS leg_origin, s[leg_no + 1] AS leg_dest,
           CASE WHEN leg_no = 1 AND truck_position IN ('front', 'both') THEN 'T'
                WHEN leg_no = len(s) - 1 AND truck_position IN ('end', 'both') THEN 'T'
                ELSE 'F' END AS mode
    FROM routes
)
SELECT l.*, distance, freq, wb, wb_available
FROM legs l LEFT JOIN network_edges e ON e.origin = leg_origin AND e.dest = leg_dest AND e.mode = l.mode
