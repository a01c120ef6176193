-- On-time and late rows per publication date and lane, after the last load day has ended.
WITH feed AS (
    SELECT *, max(published) OVER () AS newest,
           coalesce(published + 2 < max(published) OVER (
               ORDER BY CAST(loaded_at AS DATE) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), false) AS late,
           op_flight || ' ' || dep_date || ' ' || dep_minute AS flight
    FROM flight_schedule
    WHERE loaded_at IS NOT NULL AND published IS NOT NULL
)
SELECT published, op_carrier, trim(origin, ' ') AS origin, trim(dest, ' ') AS dest,
       count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
       count(DISTINCT flight) FILTER (NOT late) AS flights,
       count(DISTINCT flight) FILTER (NOT late AND publish_code = 'X') AS withdrawn_flights,
       bool_and(published + 2 < newest) AS closed
FROM feed
GROUP BY ALL
