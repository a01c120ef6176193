-- Rows, markets and routes at each stage of the run.
-- uses: lane_statistics, truck_lanes, all_paths, small_shipment_pool, large_shipment_pool, export_pool
WITH strict AS (SELECT origin, dest, route FROM strict_flight_paths),
after_relaxed AS (FROM strict UNION ALL SELECT origin, dest, route FROM widebody_recovery_paths),
after_manual AS (FROM after_relaxed UNION ALL SELECT origin, dest, route FROM manual_paths),
after_truck AS (FROM after_manual UNION ALL SELECT origin, dest, route FROM truck_paths),
staged AS (
    SELECT 'strict' AS stage, * FROM strict
    UNION ALL SELECT 'lanes', origin, dest, NULL FROM lane_statistics
    UNION ALL SELECT 'truck_lanes', origin, dest, NULL FROM truck_lanes
    UNION ALL SELECT 'after_relaxed', * FROM after_relaxed
    UNION ALL SELECT 'after_manual', * FROM after_manual
    UNION ALL SELECT 'after_truck', * FROM after_truck
    UNION ALL SELECT 'relaxed_only', * FROM after_relaxed ANTI JOIN strict USING (origin, dest, route)
    UNION ALL SELECT 'manual_only', * FROM after_manual ANTI JOIN after_relaxed USING (origin, dest, route)
    UNION ALL SELECT 'truck_only', * FROM after_truck ANTI JOIN after_manual USING (origin, dest, route)
    UNION ALL SELECT 'all', origin, dest, route FROM all_paths
    UNION ALL SELECT 'small', origin, dest, route FROM small_shipment_pool
    UNION ALL SELECT 'large', origin, dest, route FROM large_shipment_pool
    UNION ALL SELECT 'combined', origin, dest, route FROM interleaved_pool
    UNION ALL SELECT 'export', origin, dest, route FROM export_pool
), stages AS (
    SELECT unnest([
        'lanes', 'truck_lanes', 'strict', 'after_relaxed', 'after_manual', 'after_truck', 'relaxed_only',
        'manual_only', 'truck_only', 'all', 'small', 'large', 'combined', 'export'
    ]) AS stage
)
SELECT stage, count(origin) AS row_count,
       count(DISTINCT (origin, dest)) FILTER (origin IS NOT NULL) AS markets,
       CASE WHEN stage NOT LIKE '%lanes' THEN count(DISTINCT route) END AS routes
FROM stages LEFT JOIN staged USING (stage)
GROUP BY stage
