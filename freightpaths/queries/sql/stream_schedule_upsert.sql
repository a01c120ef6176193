-- Every flight's newest version.
-- uses: flight_versions
SELECT * FROM flight_versions
QUALIFY published = max(published) OVER (PARTITION BY op_carrier, op_flight, origin, dest, dep_date, dep_minute)
