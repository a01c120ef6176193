-- The length and circuity of each distinct hand-entered route; null where a distance is lacking.
-- uses: manual_route_parse, station_distances
WITH routes AS (
    SELECT DISTINCT origin, dest, route, stops, string_split(route, '-') AS s
    FROM manual_route_parse WHERE status = 'ok'
)
SELECT r.origin, r.dest, route, stops,
       a.gcd + b.gcd + CASE WHEN stops = 2 THEN c.gcd ELSE 0 END AS distance,
       distance / m.gcd AS circuity, m.max_circuity
FROM routes r
LEFT JOIN station_distances m ON m.origin = r.origin AND m.dest = r.dest
LEFT JOIN station_distances a ON a.origin = s[1] AND a.dest = s[2]
LEFT JOIN station_distances b ON b.origin = s[2] AND b.dest = s[3]
LEFT JOIN station_distances c ON c.origin = s[3] AND c.dest = s[4]
