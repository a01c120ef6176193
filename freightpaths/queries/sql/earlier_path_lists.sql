-- The earlier system's flat paths with their stations as a list.
SELECT * EXCLUDE (stops, route),
       [origin] || [
           c FOR c IN [regexp_replace(x, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') FOR x IN [cp_1, cp_2, cp_3, cp_4]]
           IF c <> ''
       ] || [dest] AS path
FROM earlier_paths
WHERE stage NOT IN ('lanes', 'export') AND origin IS NOT NULL AND dest IS NOT NULL
