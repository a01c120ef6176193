-- The three nearest connecting airports of each freight station outside the network.
-- uses: station_distances, station_dimension, network_edges, flight_edges
SELECT s.code, CAST(row_number() OVER (PARTITION BY s.code ORDER BY gcd, a.code) AS INTEGER) AS choice,
       a.code AS airport, gcd AS distance
FROM station_distances
JOIN station_dimension s ON s.code = origin
JOIN station_dimension a ON a.code = dest
WHERE gcd <= 300 AND s.outbound AND s.code NOT IN (SELECT origin FROM network_edges)
  AND a.code IN (SELECT origin FROM flight_edges) AND (a.country <> 'US' OR a.gateway)
  AND (s.country <> 'GB' OR a.country = 'GB')
QUALIFY choice <= 3
