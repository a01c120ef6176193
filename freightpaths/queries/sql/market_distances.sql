-- Every market between flown stations, with its direct distance and detour limit.
-- uses: flight_nodes, station_distances
SELECT o.code AS origin, d.code AS dest, m.gcd, m.max_circuity
FROM flight_nodes o
JOIN flight_nodes d ON o.code <> d.code AND o.outbound AND d.inbound
LEFT JOIN station_distances m ON m.origin = o.code AND m.dest = d.code
