-- Per band, the limit that would admit 95% of the routes in use today.
-- uses: current_route_lengths
WITH banded AS (
    SELECT route, circuity, min(line_no) AS line_no
    FROM current_route_lengths JOIN circuity_bands ON start_mile <= gcd AND gcd < end_mile
    WHERE circuity IS NOT NULL
    GROUP BY ALL
)
SELECT line_no, count(route) AS routes,
       CASE WHEN max_circuity IS NOT NULL THEN count(*) FILTER (circuity > max_circuity) END AS over_limit,
       list(circuity ORDER BY circuity)[CAST(ceil(0.95 * count(route)) AS BIGINT)] AS suggested_limit
FROM circuity_bands LEFT JOIN banded USING (line_no)
GROUP BY line_no, max_circuity
