-- The gaps of more than 36 hours after a carrier's deliveries.
WITH deliveries AS (
    SELECT DISTINCT op_carrier, loaded_at FROM flight_schedule WHERE loaded_at IS NOT NULL
), gaps AS (
    SELECT op_carrier, loaded_at AS silent_since, loaded_at + INTERVAL 36 HOUR AS alarm_at,
           lead(loaded_at) OVER (PARTITION BY op_carrier ORDER BY loaded_at) AS resumed_at,
           coalesce(resumed_at, max(loaded_at) OVER ()) AS silent_until
    FROM deliveries
)
SELECT * EXCLUDE (silent_until), date_sub('minute', silent_since, silent_until) AS silent_minutes
FROM gaps
WHERE op_carrier IS NOT NULL AND silent_until > alarm_at
