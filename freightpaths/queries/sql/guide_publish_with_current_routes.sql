-- The guide with today's routes in the places that computed routes leave free.
-- uses: export_pool, current_routes_load
SELECT origin, dest, route, CAST(place AS INTEGER) AS priority, km AS distance_km
FROM (
    SELECT origin, dest, route, coalesce(p.distance_km, c.distance_km) AS km,
           row_number() OVER (
               PARTITION BY origin, dest
               ORDER BY coalesce(p.priority, 99), p.distance_km NULLS FIRST, c.priority NULLS FIRST,
                        c.distance_km NULLS FIRST, route NULLS FIRST
           ) AS place
    FROM export_pool p FULL JOIN current_routes_load c USING (origin, dest, route)
)
WHERE place <= 7 AND origin IN (SELECT origin FROM export_pool) AND dest IN (SELECT dest FROM export_pool)
