-- The onward flights in reach of every flight into a gateway.
-- uses: timed_flights, station_dimension
WITH arrivals AS (
    SELECT *, CAST(arr_gmt AS DATE) + unnest([0, 1]) AS onward_day
    FROM timed_flights WHERE dest IN (SELECT code FROM station_dimension WHERE gateway)
)
SELECT a.op_flight, a.origin, a.dest, a.dep_gmt, a.arr_gmt, count(b.dest) AS onward,
       count(*) FILTER (b.widebody = 1) AS onward_widebody,
       CAST(date_sub('minute', a.arr_gmt, min(b.dep_gmt)) AS INTEGER) AS wait_minutes
FROM arrivals a
LEFT JOIN timed_flights b
    ON b.origin = a.dest AND CAST(b.dep_gmt AS DATE) = onward_day AND b.dest <> a.origin
    AND b.dep_gmt BETWEEN a.arr_gmt + INTERVAL 2 HOUR AND a.arr_gmt + INTERVAL 24 HOUR
GROUP BY a.op_flight, a.origin, a.dest, a.dep_gmt, a.arr_gmt
