-- Each market's eight best paths for small shipments.
-- uses: all_paths
SELECT origin, dest, route, CAST(place AS INTEGER) AS grade, stops, mode, source_priority,
       tot_freq, tot_wb, wb_available, circuity, miles, distance_km
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY origin, dest ORDER BY stops, mode, tot_freq DESC, circuity, tot_wb DESC, miles, route
    ) AS place
    FROM all_paths
)
WHERE place <= 8
