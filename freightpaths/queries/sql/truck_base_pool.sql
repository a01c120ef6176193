-- The flight paths worth extending by truck.
-- uses: flight_only_paths
SELECT * EXCLUDE (grade),
       CAST(row_number() OVER (
           PARTITION BY origin, dest
           ORDER BY stops, source_priority, tot_freq DESC, circuity, wb_available DESC, tot_wb DESC, route
       ) AS INTEGER) AS base_rank
FROM flight_only_paths
QUALIFY base_rank <= 10 OR tot_wb > 0.02
