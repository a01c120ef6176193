-- Every path of one to three flights without a repeated station, unfiltered, with what the rules need to judge it.
-- uses: flight_edges, station_dimension, station_distances
WITH RECURSIVE walk(s, c, g, legs, distance, tot_freq, tot_wb, wb_available) AS (
    SELECT [code], [country], [gateway], []::DOUBLE[], 0e0, 0e0, 0e0, 1 FROM station_dimension
    UNION ALL
    SELECT list_append(s, e.dest), list_append(c, d.country), list_append(g, d.gateway), list_append(legs, e.distance),
           w.distance + e.distance, tot_freq + e.freq, tot_wb + e.wb, least(w.wb_available, e.wb_available)
    FROM walk w
    JOIN flight_edges e ON e.origin = s[-1]
    JOIN station_dimension d ON d.code = e.dest
    WHERE len(s) < 4 AND NOT list_contains(s, e.dest)
)
SELECT s[1] AS origin, s[-1] AS dest, array_to_string(s, '-') AS route, CAST(len(s) - 2 AS INTEGER) AS stops,
       distance, distance / m.gcd AS circuity, tot_freq, tot_wb, wb_available, m.gcd, m.max_circuity,
       [s[i] FOR i IN range(2, len(s)) IF c[i] = 'US'] AS home_connections,
       [s[i] FOR i IN range(2, len(s)) IF c[i] = 'US' AND NOT g[i]] AS closed_connections,
       CASE len(s)
           WHEN 3 THEN NOT (NOT list_contains(c, 'US') OR (c[1] = c[3] AND c[1] <> c[2]))
           WHEN 4 THEN NOT ((c[2] <> 'US' AND c[3] <> 'US') OR (c[1] = c[4] AND c[1] <> 'US')
                            OR (c[1] = c[3] AND c[1] <> c[2]) OR (c[2] = c[4] AND c[2] <> c[3]))
           ELSE true
       END AS country_ok,
       (legs[1] + legs[2]) / front.gcd AS front_circuity, front.max_circuity AS front_limit,
       (legs[2] + legs[3]) / back.gcd AS back_circuity, back.max_circuity AS back_limit
FROM walk
LEFT JOIN station_distances m ON m.origin = s[1] AND m.dest = s[-1]
LEFT JOIN station_distances front ON front.origin = s[-4] AND front.dest = s[3]
LEFT JOIN station_distances back ON back.origin = s[2] AND back.dest = s[4]
WHERE len(s) > 1
