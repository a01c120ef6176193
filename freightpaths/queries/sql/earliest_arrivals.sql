-- The earliest arrival from each gateway at every other station.
-- uses: timed_flights, station_dimension
WITH RECURSIVE best(gateway, dest, arrival) USING KEY (gateway, dest) AS (
    SELECT code, code, TIMESTAMP '2024-01-07 22:00' FROM station_dimension WHERE gateway
    UNION ALL
    SELECT b.gateway, f.dest, min(arr_gmt)
    FROM best b
    JOIN timed_flights f ON f.origin = b.dest AND dep_gmt >= b.arrival + INTERVAL 2 HOUR
    LEFT JOIN recurring.best known ON known.gateway = b.gateway AND known.dest = f.dest
    WHERE known.arrival IS NULL OR arr_gmt < known.arrival
    GROUP BY b.gateway, f.dest
)
SELECT *, date_sub('minute', TIMESTAMP '2024-01-08', arrival) AS transit_minutes FROM best WHERE gateway <> dest
