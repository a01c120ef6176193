-- The run's path sets by mode, provenance and stops.
-- uses: all_paths, small_shipment_pool, large_shipment_pool, truck_paths
SELECT stage, mode, source_priority, stops, count(*) AS row_count,
       count(*) FILTER (wb_available = 1) AS widebody_rows, count(DISTINCT (origin, dest)) AS markets
FROM (
    SELECT 'all' AS stage, * FROM all_paths
    UNION ALL BY NAME SELECT 'small' AS stage, * FROM small_shipment_pool
    UNION ALL BY NAME SELECT 'large' AS stage, * FROM large_shipment_pool
    UNION ALL BY NAME
    SELECT if(served, 'truck_served', 'truck_new') AS stage, 'T' AS mode, 9 AS source_priority, * FROM truck_paths
)
GROUP BY ALL
