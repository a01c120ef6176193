-- How long freight takes in each market, counted from any moment until the last departure.
-- uses: market_journey_options
WITH departures AS (
    SELECT origin, dest, departure, min(arrival) AS arrival
    FROM market_journey_options
    WHERE departure > TIMESTAMP '2024-01-01'
    GROUP BY ALL
), worth_taking AS (
    SELECT * FROM departures
    QUALIFY coalesce(arrival < min(arrival) OVER (
        PARTITION BY origin, dest ORDER BY departure ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), true)
), spans AS (
    SELECT *, lag(departure, 1, TIMESTAMP '2024-01-01') OVER (PARTITION BY origin, dest ORDER BY departure) AS since,
           epoch(departure - since) AS gap
    FROM worth_taking
)
SELECT origin, dest, count(*) AS departures, max(departure) AS last_departure,
       min(date_sub('minute', departure, arrival)) AS best_minutes,
       sum(gap * (gap / 2 + epoch(arrival - departure))) / sum(gap) / 60 AS mean_minutes,
       max(date_sub('minute', since, arrival)) AS worst_minutes
FROM spans
GROUP BY ALL
