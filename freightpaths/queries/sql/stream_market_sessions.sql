-- Each market's requests in bursts with gaps of at most six hours.
WITH requests AS (
    SELECT DISTINCT itinerary_id, submitted_at, stations,
           trim(stations[1], ' ') AS origin, trim(stations[-1], ' ') AS dest
    FROM itineraries
    WHERE len(stations) >= 2 AND origin IS NOT NULL AND dest IS NOT NULL AND submitted_at IS NOT NULL
), marked AS (
    SELECT *, submitted_at > lag(submitted_at) OVER (PARTITION BY origin, dest ORDER BY submitted_at) + INTERVAL 6 HOUR
                  AS after_gap
    FROM requests
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY origin, dest ORDER BY submitted_at) AS burst FROM marked
)
SELECT origin, dest, min(submitted_at) AS first_at, max(submitted_at) AS last_at, count(*) AS requests,
       count(DISTINCT stations) AS routings
FROM numbered
GROUP BY origin, dest, burst
