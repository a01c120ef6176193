-- The earlier system's paths under today's ranking.
-- uses: earlier_path_lists
WITH usable AS (
    SELECT DISTINCT origin, dest, array_to_string(path, '-') AS route, len(path) - 2 AS stops, mode,
           tot_freq, tot_wb, wb_available, circuity, distance
    FROM earlier_path_lists
    WHERE stage = 'all' AND wb_available IS NOT NULL AND mode IN ('F', 'T')
      AND isfinite(tot_freq) AND isfinite(tot_wb) AND isfinite(circuity) AND distance BETWEEN 0 AND 999999
), paths AS (
    SELECT *, round(distance) AS miles FROM usable QUALIFY count(*) OVER (PARTITION BY origin, dest, route) = 1
), pools AS (
    SELECT *, 'large' AS pool, row_number() OVER (
        PARTITION BY origin, dest ORDER BY stops, mode, circuity, tot_wb DESC, tot_freq DESC, route
    ) AS grade
    FROM paths WHERE wb_available = 1
    UNION ALL
    SELECT *, 'small', row_number() OVER (
        PARTITION BY origin, dest ORDER BY stops, mode, tot_freq DESC, circuity, tot_wb DESC, miles, route
    ) AS grade
    FROM paths QUALIFY grade <= 8
), offers AS (
    SELECT *, 1 AS slot FROM pools WHERE stops = 0
    UNION ALL
    SELECT *, [2, 4, 7, 8][row_number() OVER (
        PARTITION BY origin, dest ORDER BY stops, mode, tot_freq DESC, circuity, pool, route
    )]
    FROM pools WHERE stops > 0
    UNION ALL
    SELECT *, list_resize([3, 5, 6, 9, 10, 11], 16, 19)[row_number() OVER (PARTITION BY origin, dest ORDER BY grade)]
    FROM pools WHERE stops > 0 AND pool = 'large'
), taken AS (
    SELECT * FROM offers WHERE slot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY origin, dest, route ORDER BY slot, pool) = 1
)
SELECT origin, dest, route,
       CAST(row_number() OVER (
           PARTITION BY origin, dest ORDER BY slot, stops, grade, miles, route
       ) AS INTEGER) AS priority,
       CAST(round(distance / 0.62137119::DOUBLE) AS DECIMAL(8, 0)) AS distance_km
FROM taken
QUALIFY priority <= 7
