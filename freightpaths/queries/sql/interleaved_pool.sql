-- Both shipment pools merged by the slot pattern.
-- uses: small_shipment_pool, large_shipment_pool
WITH pools AS (
    SELECT *, 'small' AS pool FROM small_shipment_pool UNION ALL SELECT *, 'large' FROM large_shipment_pool
), offers AS (
    SELECT *, 1 AS slot FROM pools WHERE stops = 0
    UNION ALL
    SELECT *, [2, 4, 7, 8][row_number() OVER (
        PARTITION BY origin, dest ORDER BY stops, mode, tot_freq DESC, circuity, pool, route
    )]
    FROM pools WHERE stops BETWEEN 1 AND 4
    UNION ALL
    SELECT *, list_resize([3, 5, 6, 9, 10, 11], 16, 19)[row_number() OVER (PARTITION BY origin, dest ORDER BY grade)]
    FROM pools WHERE stops BETWEEN 1 AND 4 AND pool = 'large'
), taken AS (
    SELECT * FROM offers WHERE slot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY origin, dest, route ORDER BY slot, pool) = 1
)
SELECT origin, dest, route,
       CAST(row_number() OVER (
           PARTITION BY origin, dest ORDER BY slot, stops, grade, miles, route
       ) AS INTEGER) AS position,
       slot, pool, grade, stops, mode, miles, distance_km
FROM taken
QUALIFY "position" <= 40
