-- Each lane's flights in the 17 whole weeks of the horizon.
-- uses: latest_schedule, lane_statistics
WITH weeks AS (
    SELECT origin, dest, DATE '2024-01-01' + CAST(7 * unnest(range(17)) AS INTEGER) AS week_start FROM lane_statistics
), counted AS (
    SELECT origin, dest, week_start, count(widebody) AS flights, count(*) FILTER (widebody = 1) AS widebody_flights
    FROM weeks
    LEFT JOIN (SELECT *, CAST(date_trunc('week', dep_date) AS DATE) AS week_start FROM latest_schedule)
        USING (origin, dest, week_start)
    GROUP BY ALL
)
SELECT *, flights - lag(flights) OVER w AS flights_change, avg(flights) OVER (w ROWS 3 PRECEDING) AS mean_4_weeks
FROM counted
WINDOW w AS (PARTITION BY origin, dest ORDER BY week_start)
