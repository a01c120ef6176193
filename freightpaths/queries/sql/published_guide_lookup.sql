-- The earlier guide's rows, numbered, for every market with expected freight.
-- uses: earlier_guide_load
WITH chosen AS (
    SELECT DISTINCT trim(origin, ' ') AS origin, trim(dest, ' ') AS dest
    FROM freight_demand
    WHERE origin IS NOT NULL AND dest IS NOT NULL
), numbered AS (
    SELECT *, count(*) OVER market AS route_count,
           row_number() OVER (market ORDER BY priority NULLS FIRST, route NULLS FIRST, distance_km NULLS FIRST) AS place
    FROM earlier_guide_load
    WINDOW market AS (PARTITION BY origin, dest)
)
SELECT origin, dest, CAST(coalesce(place, 0) AS INTEGER) AS position,
       CAST(coalesce(route_count, 0) AS INTEGER) AS route_count, route, priority, distance_km
FROM chosen LEFT JOIN numbered USING (origin, dest)
