-- Served markets by pair of countries, with subtotals.
-- uses: all_paths, station_dimension
WITH served AS (
    SELECT origin, dest, min(stops) AS stops, max(wb_available) AS wb, min(mode) AS mode, min(circuity) AS circuity
    FROM all_paths GROUP BY ALL
)
SELECT o.country AS origin_country, d.country AS dest_country, count(*) AS markets,
       count(*) FILTER (stops = 0) AS nonstop_markets, count(*) FILTER (wb = 1) AS widebody_markets,
       count(*) FILTER (mode = 'T') AS truck_dependent_markets, avg(circuity) AS mean_best_circuity
FROM served JOIN station_dimension o ON o.code = origin JOIN station_dimension d ON d.code = dest
GROUP BY ROLLUP (o.country, d.country)
