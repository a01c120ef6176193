-- The paths that would be strict if every station were a gateway.
-- uses: simple_flight_paths
SELECT origin, dest, wb_available, home_connections, closed_connections
FROM simple_flight_paths
WHERE circuity <= max_circuity AND country_ok
  AND (front_circuity IS NULL OR front_circuity <= front_limit)
  AND (back_circuity IS NULL OR back_circuity <= back_limit)
