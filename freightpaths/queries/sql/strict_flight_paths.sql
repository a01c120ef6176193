-- Flight paths that meet every rule, graded within their market.
-- uses: simple_flight_paths
SELECT origin, dest, route, stops, distance, circuity, tot_freq, tot_wb, wb_available,
       CAST(row_number() OVER (
           PARTITION BY origin, dest ORDER BY stops, tot_freq DESC, circuity, tot_wb DESC, route
       ) AS INTEGER) AS grade
FROM simple_flight_paths
WHERE circuity <= max_circuity AND len(closed_connections) = 0 AND country_ok
  AND (front_circuity IS NULL OR front_circuity <= front_limit)
  AND (back_circuity IS NULL OR back_circuity <= back_limit)
