-- Each flight leg with the withdrawals on its lane around the time of submission.
-- uses: itinerary_flight_legs
SELECT DISTINCT l.*, op_flight, dep_date, dep_minute, loaded_at, loaded_at <= submitted_at AS already_known
FROM itinerary_flight_legs l JOIN flight_schedule s ON trim(s.origin, ' ') = l.origin AND trim(s.dest, ' ') = l.dest
WHERE publish_code = 'X' AND op_carrier = 'ZZ' AND mkt_carrier = 'ZZ' AND op_flight = mkt_flight
  AND dep_minute IS NOT NULL AND dep_date - CAST(submitted_at AS DATE) BETWEEN 0 AND 14
  AND loaded_at BETWEEN submitted_at - INTERVAL 168 HOUR AND submitted_at + INTERVAL 168 HOUR
