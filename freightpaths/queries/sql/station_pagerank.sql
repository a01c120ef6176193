-- Weighted PageRank after 200 steps, by when it has settled to within 1e-14.
-- uses: flight_edges, flight_nodes
WITH RECURSIVE shares AS (
    SELECT origin, dest, freq / sum(freq) OVER (PARTITION BY origin) AS share FROM flight_edges
    UNION ALL
    SELECT a.code, unnest((SELECT list(code) FROM flight_nodes)), 1 / (SELECT count(*) FROM flight_nodes)
    FROM flight_nodes a WHERE a.code NOT IN (SELECT origin FROM flight_edges)
    UNION ALL
    SELECT code, code, 0 FROM flight_nodes
), walk(step, code, score) AS (
    SELECT 0, code, 1 / count(*) OVER () FROM flight_nodes
    UNION ALL
    SELECT step + 1, dest, 0.15 / (SELECT count(*) FROM flight_nodes) + 0.85 * sum(score * share)
    FROM walk JOIN shares ON origin = code
    WHERE step < 200
    GROUP BY step, dest
)
SELECT code, score FROM walk WHERE step = 200
