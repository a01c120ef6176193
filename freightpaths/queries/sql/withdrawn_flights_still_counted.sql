-- Flights of the latest schedule that a later publication withdrew.
-- uses: latest_schedule, flight_versions
WITH counted AS (
    SELECT op_carrier, op_flight, origin, dest, dep_date, dep_minute, published AS counted_published,
           count(*) AS counted_rows, CAST(sum(widebody) AS BIGINT) AS counted_widebodies
    FROM latest_schedule GROUP BY ALL
)
SELECT counted.*, min(published) AS withdrawn_on
FROM counted JOIN flight_versions USING (op_carrier, op_flight, origin, dest, dep_date, dep_minute)
WHERE withdrawn AND published > counted_published
GROUP BY ALL
