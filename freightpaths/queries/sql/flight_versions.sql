-- Each publication of every carrier's own flights.
SELECT op_carrier, op_flight, trim(origin, ' ') AS origin, trim(dest, ' ') AS dest, dep_date, dep_minute, published,
       count(*) FILTER (publish_code = 'X') > 0 AS withdrawn, max(trim(equipment, ' ')) AS equipment
FROM flight_schedule
WHERE op_carrier = mkt_carrier AND op_flight = mkt_flight
  AND origin || dest || dep_date || dep_minute || published IS NOT NULL
GROUP BY ALL
