-- The routes in use today as typed, distinct rows.
SELECT DISTINCT origin, dest, trim(route, ' ') AS route,
       CASE WHEN regexp_full_match(priority, ' *[+-]?[0-9]+ *') THEN TRY_CAST(priority AS INTEGER) END AS priority,
       CASE WHEN regexp_full_match(distance_km, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN TRY_CAST(distance_km AS DECIMAL(8, 0)) END AS distance_km
FROM current_routes
