-- The markets that only the earlier export, or only this run's, has.
-- uses: export_pool
WITH before AS (
    SELECT DISTINCT trim(origin, ' ') AS origin, trim(dest, ' ') AS dest, trim(route, ' ') AS route
    FROM earlier_paths WHERE stage = 'export'
)
SELECT origin, dest, 'missing' AS status, count(*) AS routes
FROM before ANTI JOIN export_pool USING (origin, dest) GROUP BY origin, dest
UNION ALL
SELECT origin, dest, 'extra', count(*) FROM export_pool ANTI JOIN before USING (origin, dest) GROUP BY origin, dest
