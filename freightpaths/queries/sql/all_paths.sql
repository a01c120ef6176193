-- Paths of all four kinds in the wide layout.
-- uses: flight_only_paths, truck_paths, station_distances
WITH paths AS (
    SELECT *, string_split(route, '-')[2:-2] AS via
    FROM (
        SELECT *, 'F' AS mode FROM flight_only_paths
        UNION ALL SELECT * EXCLUDE (served, truck_rank), 999, 9, 'T' FROM truck_paths
    )
)
SELECT origin, dest, route, stops, distance, circuity, tot_freq, tot_wb, wb_available,
       via[1] AS cp_1, via[2] AS cp_2, via[3] AS cp_3, via[4] AS cp_4, mode, source_priority, grade, gcd,
       CAST(round(distance) AS DECIMAL(6, 0)) AS miles,
       CAST(round(distance / 0.62137119::DOUBLE) AS DECIMAL(8, 0)) AS distance_km
FROM paths JOIN station_distances USING (origin, dest)
