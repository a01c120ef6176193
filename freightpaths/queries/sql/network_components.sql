-- Strong and weak groups, from the full reachability relation.
-- uses: network_edges
WITH RECURSIVE links AS (
    SELECT origin, dest, unnest([true, false]) AS directed FROM network_edges
    UNION SELECT dest, origin, false FROM network_edges
), reach(code, other, directed) AS (
    SELECT origin, origin, unnest([true, false]) FROM links
    UNION
    SELECT code, dest, r.directed FROM reach r JOIN links l ON origin = other AND l.directed = r.directed
)
SELECT a.code, min(a.other) FILTER (a.directed) AS strong_id, count(*) FILTER (a.directed) AS strong_size,
       min(a.other) FILTER (NOT a.directed) AS weak_id, count(*) FILTER (NOT a.directed) AS weak_size
FROM reach a JOIN reach b ON b.code = a.other AND b.other = a.code AND b.directed = a.directed
GROUP BY a.code
