-- The earlier system's truck, full and small-shipment tables by mode, provenance and stops.
SELECT stage, mode, source_priority, stops, count(*) AS row_count, count(DISTINCT origin || '-' || dest) AS markets
FROM earlier_paths
WHERE stage IN ('truck_new', 'truck_served', 'all', 'small')
GROUP BY ALL
