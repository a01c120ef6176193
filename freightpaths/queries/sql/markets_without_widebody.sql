-- Markets with no strict all-wide-body path.
-- uses: market_distances, strict_flight_paths
SELECT origin, dest, gcd, count(route) AS strict_paths
FROM market_distances LEFT JOIN strict_flight_paths USING (origin, dest)
GROUP BY origin, dest, gcd
HAVING coalesce(max(wb_available), 0) = 0
