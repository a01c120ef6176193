-- Each flight leg with the last load for its lane at the time of submission.
-- uses: itinerary_flight_legs
WITH loads AS (
    SELECT trim(origin, ' ') AS lane_origin, trim(dest, ' ') AS lane_dest, loaded_at, max(published) AS newest,
           count(*) FILTER (publish_code = 'X') > 0 AS has_withdrawal
    FROM flight_schedule
    WHERE op_carrier = 'ZZ' AND mkt_carrier = 'ZZ' AND op_flight = mkt_flight AND published IS NOT NULL
    GROUP BY ALL
)
SELECT l.*, loaded_at, newest AS published, has_withdrawal, date_sub('minute', loaded_at, submitted_at) AS age_minutes
FROM itinerary_flight_legs l LEFT JOIN loads ON lane_origin = origin AND lane_dest = dest AND loaded_at <= submitted_at
QUALIFY row_number() OVER (PARTITION BY itinerary_id, leg_no ORDER BY loaded_at DESC) = 1
