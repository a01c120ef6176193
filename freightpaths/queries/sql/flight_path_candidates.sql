-- Flight paths within their market's detour limit.
-- uses: simple_flight_paths
SELECT origin, dest, route, stops, distance, circuity, tot_freq, tot_wb, wb_available
FROM simple_flight_paths
WHERE circuity <= max_circuity
