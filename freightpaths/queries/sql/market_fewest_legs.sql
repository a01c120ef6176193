-- The fewest flights between stations through allowed gateways, and the number of such chains.
-- uses: flight_edges, station_dimension
WITH RECURSIVE best(origin, dest, legs, shortest_chains) USING KEY (origin, dest) AS (
    SELECT origin, dest, 1, CAST(1 AS BIGINT) FROM flight_edges
    UNION ALL
    SELECT b.origin, e.dest, min(b.legs) + 1, CAST(sum(b.shortest_chains) AS BIGINT)
    FROM best b
    JOIN station_dimension d ON d.code = b.dest AND (d.country <> 'US' OR d.gateway)
    JOIN flight_edges e ON e.origin = b.dest AND e.dest <> b.origin
    LEFT JOIN recurring.best known ON known.origin = b.origin AND known.dest = e.dest
    WHERE known.legs IS NULL
    GROUP BY b.origin, e.dest
)
SELECT * FROM best
