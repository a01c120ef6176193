-- The routes in use today against the present network.
-- uses: current_routes_load, current_route_lengths
SELECT origin, dest, route, priority, distance_km, legs, unserved_legs,
       CAST(round(miles / 0.62137119::DOUBLE) AS BIGINT) AS computed_km,
       abs(distance_km - computed_km) > 0.02 * computed_km AS km_wrong,
       circuity, circuity <= max_circuity AS within_limit
FROM current_routes_load JOIN current_route_lengths USING (route)
