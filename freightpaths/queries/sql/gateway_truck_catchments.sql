-- The gateway that each station reaches by the shortest chain of truck lanes.
-- uses: network_edges, station_dimension
WITH RECURSIVE lanes AS (
    SELECT origin, dest, CAST(round(distance * 1e6) AS BIGINT) AS micromiles FROM network_edges WHERE mode = 'T'
), best(code, gateway, cost) USING KEY (code, gateway) AS (
    SELECT code, code, CAST([0, 0] AS BIGINT[]) FROM station_dimension WHERE gateway
    UNION ALL
    SELECT origin, b.gateway, min([b.cost[1] + micromiles, b.cost[2] + 1])
    FROM best b
    JOIN lanes ON dest = b.code
    LEFT JOIN recurring.best known ON known.code = origin AND known.gateway = b.gateway
    WHERE known.cost IS NULL OR [b.cost[1] + micromiles, b.cost[2] + 1] < known.cost
    GROUP BY origin, b.gateway
)
SELECT code, gateway, cost[1] / 1e6 AS distance, CAST(cost[2] AS INTEGER) AS legs
FROM best
QUALIFY row_number() OVER (PARTITION BY code ORDER BY cost[1], gateway) = 1 AND code <> gateway
