-- Each earlier stage beside this run's, with the markets and routes that both have.
-- uses: earlier_stage_ledger, earlier_stage_routes, lane_statistics, strict_flight_paths, small_shipment_pool
-- uses: large_shipment_pool, interleaved_pool, export_pool, guide_publish
WITH ours AS (
    SELECT 'lanes' AS stage, origin, dest, CAST(NULL AS VARCHAR) AS route FROM lane_statistics
    UNION ALL SELECT 'flight', origin, dest, route FROM strict_flight_paths
    UNION ALL SELECT 'small', origin, dest, route FROM small_shipment_pool
    UNION ALL SELECT 'large', origin, dest, route FROM large_shipment_pool
    UNION ALL SELECT 'combined', origin, dest, route FROM interleaved_pool
    UNION ALL SELECT 'export', origin, dest, route FROM export_pool
    UNION ALL SELECT 'final', origin, dest, route FROM guide_publish
), both_markets AS (
    SELECT stage, origin, dest FROM ours INTERSECT SELECT stage, origin, dest FROM earlier_stage_routes
), both_routes AS (
    SELECT stage, route FROM ours INTERSECT SELECT stage, route FROM earlier_stage_routes
)
SELECT stage,
       row_count AS old_rows,
       (SELECT count(*) FROM ours WHERE stage = l.stage) AS new_rows,
       markets AS old_markets,
       (SELECT count(DISTINCT [origin, dest]) FROM ours WHERE stage = l.stage) AS new_markets,
       (SELECT count(*) FROM both_markets WHERE stage = l.stage) AS shared_markets,
       routes AS old_routes,
       if(stage = 'lanes', NULL, (SELECT count(DISTINCT route) FROM ours WHERE stage = l.stage)) AS new_routes,
       if(stage = 'lanes', NULL, (SELECT count(*) FROM both_routes WHERE stage = l.stage)) AS shared_routes
FROM earlier_stage_ledger l
