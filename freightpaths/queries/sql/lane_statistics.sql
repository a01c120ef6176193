-- Flights and wide-bodies per day of service on each lane.
-- uses: latest_schedule
SELECT origin, dest,
       CAST(count(DISTINCT dep_date) AS INTEGER) AS service_days,
       count(*) / service_days AS avg_freq,
       CAST(sum(widebody) AS DOUBLE) / service_days AS wb,
       CAST(wb > 0.05 AS INTEGER) AS wb_available
FROM latest_schedule
GROUP BY origin, dest
