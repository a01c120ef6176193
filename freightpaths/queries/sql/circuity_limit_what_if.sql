-- Strict paths and markets under scaled detour limits.
-- uses: simple_flight_paths
WITH scenarios AS (
    SELECT unnest([90, 100, 110, 125]) AS pct
), admitted AS (
    SELECT pct, origin || '-' || dest AS market, wb_available
    FROM scenarios JOIN simple_flight_paths
        ON circuity <= max_circuity * (pct / 100)
        AND (front_circuity IS NULL OR front_circuity <= front_limit * (pct / 100))
        AND (back_circuity IS NULL OR back_circuity <= back_limit * (pct / 100))
    WHERE len(closed_connections) = 0 AND country_ok
)
SELECT pct AS "percent", count(market) AS paths, count(DISTINCT market) AS markets,
       count(DISTINCT market) FILTER (wb_available = 1) AS widebody_markets
FROM scenarios LEFT JOIN admitted USING (pct)
GROUP BY pct
