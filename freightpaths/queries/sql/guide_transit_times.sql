-- When freight arrives by each flight-only route of the guide.
-- uses: guide_publish, all_paths, timed_flights
WITH RECURSIVE journey(origin, dest, route, priority, s, legs_flown, landed) AS (
    SELECT origin, dest, route, priority, string_split(route, '-'), 0, TIMESTAMP '2024-01-07 22:00'
    FROM guide_publish JOIN all_paths USING (origin, dest, route) WHERE mode = 'F'
    UNION ALL
    SELECT j.origin, j.dest, route, priority, s, legs_flown + 1, min(arr_gmt)
    FROM journey j JOIN timed_flights f
        ON f.origin = s[legs_flown + 1] AND f.dest = s[legs_flown + 2] AND dep_gmt >= landed + INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT origin, dest, route, priority, legs_flown, CASE WHEN legs_flown = len(s) - 1 THEN landed END AS arrival,
       date_sub('minute', TIMESTAMP '2024-01-08', arrival) AS transit_minutes
FROM journey
QUALIFY legs_flown = max(legs_flown) OVER (PARTITION BY route)
