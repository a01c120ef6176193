-- The best published route that avoids each leg of a first choice.
-- uses: guide_publish
WITH legs AS (
    SELECT DISTINCT origin, dest, priority, distance_km, unnest(s[:-2]) AS leg_origin, unnest(s[2:]) AS leg_dest
    FROM (SELECT *, string_split(route, '-') AS s FROM guide_publish)
), firsts AS (
    SELECT origin, dest, leg_origin, leg_dest, distance_km AS first_km FROM legs WHERE priority = 1
), others AS (
    SELECT * FROM firsts JOIN guide_publish USING (origin, dest)
    ANTI JOIN legs USING (origin, dest, priority, leg_origin, leg_dest)
    QUALIFY priority = min(priority) OVER (PARTITION BY origin, dest, leg_origin, leg_dest)
)
SELECT origin, dest, leg_origin, leg_dest, route AS fallback_route, priority AS fallback_priority,
       CAST(distance_km - first_km AS BIGINT) AS extra_km
FROM firsts LEFT JOIN others USING (origin, dest, leg_origin, leg_dest, first_km)
