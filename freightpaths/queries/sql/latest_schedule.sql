-- Every row of each flight's newest publication, between freight stations.
-- uses: operated_flights, station_dimension
SELECT *
FROM operated_flights
WHERE origin IN (SELECT code FROM station_dimension WHERE outbound)
  AND dest IN (SELECT code FROM station_dimension WHERE inbound)
  AND dep_minute IS NOT NULL
QUALIFY published = max(published) OVER (PARTITION BY op_carrier, op_flight, origin, dest, dep_date, dep_minute)
