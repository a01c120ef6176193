-- Schedule rows per carrier and first fault.
-- uses: station_coordinates
SELECT op_carrier,
       CASE WHEN op_carrier || op_flight || mkt_carrier || mkt_flight || origin || dest || dep_date || dep_minute
                     || published || publish_code || passenger IS NULL
                 OR trim(origin, ' ') = '' OR trim(dest, ' ') = '' THEN 'missing_field'
            WHEN trim(origin, ' ') = trim(dest, ' ') THEN 'same_station'
            WHEN o.code IS NULL OR d.code IS NULL THEN 'unknown_station'
            WHEN dep_minute < 0 OR dep_minute > 1439 OR dep_gmt IS NULL OR arr_gmt IS NULL
                 OR arr_gmt <= dep_gmt OR arr_gmt > dep_gmt + INTERVAL 24 HOUR THEN 'bad_time'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count, count(DISTINCT f) AS distinct_rows
FROM flight_schedule f
LEFT JOIN station_coordinates o ON o.code = trim(origin, ' ')
LEFT JOIN station_coordinates d ON d.code = trim(dest, ' ')
GROUP BY ALL
