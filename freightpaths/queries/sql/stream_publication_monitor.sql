-- The feed's volume, withdrawals and late rows per day of loading and carrier.
SELECT load_date, op_carrier, count(*) AS row_count, count(*) FILTER (publish_code = 'X') AS withdrawals,
       count(*) FILTER (load_date > published + 2) AS late_rows,
       CAST(max(load_date - published) AS INTEGER) AS max_lag_days
FROM (SELECT *, CAST(loaded_at AS DATE) AS load_date FROM flight_schedule WHERE loaded_at IS NOT NULL)
GROUP BY load_date, op_carrier
