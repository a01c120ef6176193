-- Lane statistics as they stood on each of 14 Mondays.
-- uses: freight_listings
WITH mondays AS (
    SELECT DATE '2023-10-02' + CAST(7 * unnest(range(14)) AS INTEGER) AS as_of
), latest AS (
    SELECT * FROM mondays JOIN freight_listings ON dep_date BETWEEN as_of AND as_of + 120 AND loaded_at < as_of
    WHERE op_carrier = 'ZZ'
    QUALIFY published = max(published) OVER (PARTITION BY as_of, op_flight, origin, dest, dep_date, dep_minute)
)
SELECT as_of, origin, dest, CAST(count(DISTINCT dep_date) AS INTEGER) AS service_days,
       count(*) / service_days AS avg_freq, count(*) FILTER (wide) / service_days AS wb,
       CAST(wb > 0.05 AS INTEGER) AS wb_available
FROM latest
GROUP BY as_of, origin, dest
