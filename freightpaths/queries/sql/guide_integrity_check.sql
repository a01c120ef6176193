-- The laws that each market of the earlier guide keeps.
-- uses: earlier_guide_load
SELECT origin, dest, count(*) AS row_count,
       count(*) <= 7 AND list(coalesce(priority, 0) ORDER BY priority) = range(1, count(*) + 1) AS priorities_ok,
       count(DISTINCT route) + max(CAST(route IS NULL AS INTEGER)) = count(*) AS routes_unique,
       count(*) FILTER (len(s) BETWEEN 2 AND 6 AND s[1] = origin AND s[-1] = dest) = count(*) AS ends_ok,
       count(*) FILTER (distance_km > 0) = count(*) AS distances_ok,
       count(*) FILTER (len(s) = 2 AND priority IS DISTINCT FROM 1) = 0 AS nonstop_first,
       priorities_ok AND routes_unique AND ends_ok AND distances_ok AND nonstop_first AS valid
FROM (SELECT *, string_split(route, '-') AS s FROM earlier_guide_load)
GROUP BY origin, dest
