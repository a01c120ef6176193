-- The distinct flights of the latest schedule that land after they leave.
-- uses: latest_schedule
SELECT op_flight, origin, dest, dep_gmt, arr_gmt, max(widebody) AS widebody
FROM latest_schedule
WHERE arr_gmt > dep_gmt
GROUP BY ALL
