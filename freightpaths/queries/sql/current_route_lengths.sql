-- The legs, length and circuity of each distinct route in use today.
-- uses: station_distances, network_edges
WITH legs AS (
    SELECT route, s[1] AS first_station, s[-1] AS last_station, unnest(s[:-2]) AS origin, unnest(s[2:]) AS dest
    FROM (
        SELECT DISTINCT trim(route, ' ') AS route, string_split(trim(route, ' '), '-') AS s FROM current_routes
    )
), totals AS (
    SELECT route, first_station AS origin, last_station AS dest, CAST(count(*) AS INTEGER) AS legs,
           CAST(count(*) - count(served) AS INTEGER) AS unserved_legs,
           CASE WHEN count(gcd) = count(*) THEN sum(gcd) END AS miles
    FROM legs
    LEFT JOIN station_distances USING (origin, dest)
    LEFT JOIN (SELECT DISTINCT origin, dest, true AS served FROM network_edges) USING (origin, dest)
    GROUP BY route, first_station, last_station
)
SELECT route, legs, unserved_legs, miles, gcd, max_circuity, miles / gcd AS circuity
FROM totals LEFT JOIN station_distances USING (origin, dest)
