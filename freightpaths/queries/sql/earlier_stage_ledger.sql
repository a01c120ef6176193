-- Rows, markets and routes in the earlier system's stage tables and guide file.
-- uses: earlier_stage_routes, earlier_guide_load
SELECT stage, count(*) AS row_count, count(DISTINCT [origin, dest]) AS markets,
       CASE WHEN stage <> 'lanes' THEN count(DISTINCT [route]) END AS routes
FROM earlier_stage_routes
WHERE stage <> 'final'
GROUP BY stage
UNION ALL
SELECT 'final', count(*), count(DISTINCT [origin, dest]), count(DISTINCT [route]) FROM earlier_guide_load
