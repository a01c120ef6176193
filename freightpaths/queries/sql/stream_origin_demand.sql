-- Itineraries per origin in 24-hour periods that start every six hours.
SELECT period_start, origin, count(DISTINCT itinerary_id) AS requests,
       count(DISTINCT itinerary_id) FILTER (list_contains(modes, 'T')) AS truck_requests
FROM (
    SELECT itinerary_id, modes, trim(stations[1], ' ') AS origin,
           time_bucket(INTERVAL 6 HOUR, submitted_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM itineraries
)
WHERE origin IS NOT NULL AND period_start IS NOT NULL
GROUP BY ALL
