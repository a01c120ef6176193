-- Every carrier's share of each lane.
-- uses: freight_listings
WITH latest AS (
    SELECT * FROM freight_listings
    WHERE dep_date BETWEEN DATE '2024-01-01' AND DATE '2024-04-30'
    QUALIFY published = max(published) OVER (PARTITION BY op_carrier, op_flight, origin, dest, dep_date, dep_minute)
), counted AS (
    SELECT origin, dest, op_carrier, count(*) AS flights, count(*) FILTER (wide) AS widebody_flights
    FROM latest GROUP BY ALL
)
SELECT *, flights / sum(flights) OVER lane AS share,
       CAST(rank() OVER (lane ORDER BY flights DESC) AS INTEGER) AS share_rank,
       sum(flights * flights) OVER lane / pow(sum(flights) OVER lane, 2) AS concentration
FROM counted
WINDOW lane AS (PARTITION BY origin, dest)
