-- Hand-entered routes within their detour limit that the search did not find.
-- uses: manual_route_lengths, strict_flight_paths, widebody_recovery_paths
SELECT * EXCLUDE (max_circuity), 0e0 AS tot_freq, 0e0 AS tot_wb, 0 AS wb_available
FROM manual_route_lengths
WHERE circuity <= max_circuity
  AND route NOT IN (SELECT route FROM strict_flight_paths UNION SELECT route FROM widebody_recovery_paths)
