-- The carrier's own passenger flights within the horizon.
SELECT op_carrier, op_flight, trim(origin, ' ') AS origin, trim(dest, ' ') AS dest, dep_date, dep_minute, published,
       trim(equipment, ' ') AS equipment,
       CASE WHEN trim(equipment, ' ')[1:2] IN ('33', '76', '77', '78') THEN 1 ELSE 0 END AS widebody,
       dep_gmt, arr_gmt
FROM flight_schedule
WHERE dep_date BETWEEN DATE '2024-01-01' AND DATE '2024-04-30'
  AND op_carrier = 'ZZ' AND mkt_carrier = 'ZZ' AND op_flight = mkt_flight
  AND passenger = 'Y' AND publish_code <> 'X'
