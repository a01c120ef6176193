-- The shortest chain of flights and trucks between all stations.
-- uses: network_edges, station_distances
WITH RECURSIVE best(origin, dest, distance) USING KEY (origin, dest) AS (
    SELECT DISTINCT origin, dest, distance FROM network_edges
    UNION ALL
    SELECT b.origin, e.dest, min(b.distance + e.distance)
    FROM best b
    JOIN network_edges e ON e.origin = b.dest AND e.dest <> b.origin
    LEFT JOIN recurring.best known ON known.origin = b.origin AND known.dest = e.dest
    WHERE known.distance IS NULL OR b.distance + e.distance < known.distance
    GROUP BY b.origin, e.dest
)
SELECT origin, dest, distance, distance / gcd AS circuity FROM best LEFT JOIN station_distances USING (origin, dest)
