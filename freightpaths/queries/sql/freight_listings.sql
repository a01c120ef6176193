-- All carriers' own passenger listings between freight stations, on any date.
-- uses: station_dimension
SELECT op_carrier, op_flight, o.code AS origin, d.code AS dest, dep_date, dep_minute, published, loaded_at,
       coalesce(trim(equipment, ' ')[1:2] IN ('33', '76', '77', '78'), false) AS wide
FROM flight_schedule
JOIN station_dimension o ON o.code = trim(origin, ' ') AND o.outbound
JOIN station_dimension d ON d.code = trim(dest, ' ') AND d.inbound
WHERE op_carrier = mkt_carrier AND op_flight = mkt_flight AND passenger = 'Y' AND publish_code <> 'X'
  AND dep_minute IS NOT NULL
