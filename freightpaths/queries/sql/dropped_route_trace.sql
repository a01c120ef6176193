-- Where the run lost each route of the earlier guide.
-- uses: guide_route_diff, export_pool, all_paths, truck_path_candidates, simple_flight_paths, network_edges
WITH dropped AS (
    SELECT origin, dest, route, [origin, dest, route] AS k, string_split(route, '-') AS s
    FROM guide_route_diff WHERE change = 'dropped'
), lengths AS (
    SELECT k, CASE WHEN count(distance) = count(*) THEN sum(distance) END AS miles
    FROM (SELECT k, unnest(s[:-2]) AS origin, unnest(s[2:]) AS dest FROM dropped)
    LEFT JOIN (SELECT DISTINCT origin, dest, distance FROM network_edges) USING (origin, dest)
    GROUP BY k
), candidates AS (
    SELECT [origin, dest, route] AS k, len(closed_connections) = 0 AND country_ok AS stations_ok
    FROM simple_flight_paths WHERE circuity <= max_circuity
)
SELECT origin, dest, route,
       CASE WHEN k IN (SELECT [origin, dest, route] FROM export_pool) THEN 'below_top_seven'
            WHEN k IN (SELECT [origin, dest, route] FROM small_shipment_pool) THEN 'no_slot'
            WHEN k IN (SELECT [origin, dest, route] FROM large_shipment_pool) THEN 'no_slot'
            WHEN k IN (SELECT [origin, dest, route] FROM all_paths) THEN 'not_pooled'
            WHEN k IN (SELECT [origin, dest, route] FROM truck_path_candidates) THEN 'truck_cap'
            WHEN NOT stations_ok THEN 'station_rule'
            WHEN stations_ok THEN 'sub_leg'
            WHEN len(s) < 2 OR s[1] <> origin OR s[-1] <> dest THEN 'malformed'
            WHEN miles IS NULL THEN 'missing_leg'
            WHEN max_circuity IS NULL THEN 'no_band'
            WHEN miles / gcd > max_circuity THEN 'too_circuitous'
            ELSE 'other' END AS reason
FROM dropped
LEFT JOIN lengths USING (k)
LEFT JOIN candidates USING (k)
LEFT JOIN station_distances USING (origin, dest)
