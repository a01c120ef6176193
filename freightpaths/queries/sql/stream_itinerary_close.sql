-- Each day's itineraries per origin. A row is late if one over two days newer lies before it in the file.
WITH arrived AS (
    SELECT *, row_number() OVER () AS place, CAST(submitted_at AS DATE) AS submitted_on,
           IF(submitted_on <= DATE '2024-01-01' + 120, submitted_on - 2, NULL) AS closes_before
    FROM itineraries
), judged AS (
    SELECT *, coalesce(submitted_on < max(closes_before) OVER (ORDER BY place), false) AS late,
           coalesce(submitted_on < max(closes_before) OVER (), false) AS closed
    FROM arrived
    WHERE submitted_at IS NOT NULL
)
SELECT submitted_on, trim(stations[1], ' ') AS origin,
       count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
       count(DISTINCT itinerary_id) FILTER (NOT late) AS requests,
       count(DISTINCT itinerary_id) FILTER (NOT late AND list_contains(modes, 'T')) AS truck_requests, closed
FROM judged
GROUP BY ALL
