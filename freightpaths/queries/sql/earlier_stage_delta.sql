-- The routes that each step of the earlier system added or removed.
WITH named AS (
    SELECT DISTINCT stage, trim(origin, ' ') AS origin, trim(dest, ' ') AS dest,
           CASE WHEN stage = 'export' THEN trim(route, ' ')
                ELSE array_to_string(
                    [trim(origin, ' ')] || [trim(c, ' ') FOR c IN [cp_1, cp_2, cp_3, cp_4] IF trim(c, ' ') <> '']
                        || [trim(dest, ' ')],
                    '-'
                ) END AS route
    FROM earlier_paths
), steps(from_stage, to_stage) AS (
    VALUES ('flight', 'all'), ('all', 'combined'), ('combined', 'export')
)
SELECT from_stage, to_stage, origin, dest, route, if(min(stage) = to_stage, 'added', 'removed') AS change
FROM steps JOIN named ON stage IN (from_stage, to_stage)
WHERE origin || dest || route IS NOT NULL
GROUP BY from_stage, to_stage, origin, dest, route
HAVING count(*) = 1
