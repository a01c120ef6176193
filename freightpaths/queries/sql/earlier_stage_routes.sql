-- The market and route of every row in the earlier system's stage tables and guide file.
-- uses: earlier_guide_load
WITH listed AS (
    SELECT *, [origin] || [cp_1, cp_2, cp_3, cp_4][:if(stops BETWEEN 0 AND 3, stops, 4)] || [dest] AS s
    FROM earlier_paths
    WHERE stage IN ('lanes', 'flight', 'small', 'large', 'combined', 'export')
)
SELECT stage, origin, dest,
       CASE WHEN stage = 'export' THEN route WHEN list_count(s) = len(s) THEN array_to_string(s, '-') END AS route
FROM listed
UNION ALL
SELECT 'final', origin, dest, route FROM earlier_guide_load
