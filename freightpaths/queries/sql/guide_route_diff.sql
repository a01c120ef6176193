-- The new guide against the earlier one, route by route.
-- uses: earlier_guide_load, guide_publish
WITH before AS (
    SELECT origin, dest, route, min(priority) AS priority, min(distance_km) AS distance_km
    FROM earlier_guide_load WHERE origin || dest || route IS NOT NULL GROUP BY ALL
)
SELECT origin, dest, route,
       CASE WHEN b.route IS NULL THEN 'added' WHEN g.route IS NULL THEN 'dropped'
            WHEN b.priority = g.priority THEN 'same' ELSE 'moved' END AS change,
       b.priority AS old_priority, g.priority AS new_priority,
       CAST(g.distance_km - b.distance_km AS BIGINT) AS km_change
FROM before b FULL JOIN guide_publish g USING (origin, dest, route)
