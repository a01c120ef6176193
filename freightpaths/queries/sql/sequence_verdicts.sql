-- The connection rules for the stations of every current route and every itinerary.
-- uses: station_dimension, truck_only_stations
WITH sequences AS (
    SELECT string_split(trim(route, ' '), '-') AS stations FROM current_routes UNION SELECT stations FROM itineraries
), visits AS (
    SELECT stations, unnest(stations) AS code, generate_subscripts(stations, 1) AS i FROM sequences
), judged AS (
    SELECT stations, list(coalesce(country, '') ORDER BY i) AS c,
           bool_and(i IN (1, len(stations)) OR t.code IS NULL) AS truck_only_ok,
           bool_and(i IN (1, len(stations)) OR country IS DISTINCT FROM 'US' OR gateway) AS gateway_ok
    FROM visits v
    LEFT JOIN station_dimension d ON d.code = v.code
    LEFT JOIN truck_only_stations t ON t.code = v.code
    GROUP BY stations
)
SELECT stations, truck_only_ok, gateway_ok,
       NOT CASE len(c)
           WHEN 3 THEN (c[1] <> 'US' AND c[2] <> 'US' AND c[3] <> 'US')
                    OR (c[1] = 'US' AND c[2] <> 'US' AND c[3] = 'US')
                    OR (c[1] = c[3] AND c[1] <> 'US' AND c[2] = 'US')
           WHEN 4 THEN (c[2] <> 'US' AND c[3] <> 'US') OR (c[1] = c[4] AND c[1] <> 'US')
                    OR (c[1] = c[3] AND c[1] <> c[2]) OR (c[2] = c[4] AND c[2] <> c[3])
           ELSE false
       END AS country_ok,
       truck_only_ok AND gateway_ok AND country_ok AS valid
FROM judged
