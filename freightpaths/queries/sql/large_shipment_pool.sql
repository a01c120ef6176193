-- Each market's wide-body paths, ranked for large shipments.
-- uses: all_paths
SELECT origin, dest, route,
       CAST(row_number() OVER (
           PARTITION BY origin, dest ORDER BY stops, mode, circuity, tot_wb DESC, tot_freq DESC, route
       ) AS INTEGER) AS grade,
       stops, mode, source_priority, tot_freq, tot_wb, wb_available, circuity, miles, distance_km
FROM all_paths
WHERE wb_available = 1
