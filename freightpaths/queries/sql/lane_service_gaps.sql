-- Runs of seven or more unserved days per lane and kind of service.
-- uses: latest_schedule
WITH served AS (
    SELECT origin, dest, 'any' AS service, dep_date FROM latest_schedule
    UNION SELECT origin, dest, 'widebody', dep_date FROM latest_schedule WHERE widebody = 1
), unserved AS (
    SELECT *, DATE '2024-01-01' + CAST(unnest(range(121)) AS INTEGER) AS dep_date
    FROM (SELECT DISTINCT origin, dest, service FROM served)
    EXCEPT FROM served
), runs AS (
    SELECT *,
           dep_date - CAST(row_number() OVER by_day AS INTEGER) AS run
    FROM unserved
    WINDOW by_day AS (PARTITION BY origin, dest, service ORDER BY dep_date)
)
SELECT origin, dest, service, min(dep_date) AS gap_start, max(dep_date) AS gap_end,
       CAST(count(*) AS INTEGER) AS gap_days
FROM runs
GROUP BY origin, dest, service, run
HAVING count(*) >= 7
