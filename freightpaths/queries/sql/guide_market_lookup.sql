-- The published routes of every market that an itinerary asks about.
-- uses: guide_publish
WITH asked AS (
    SELECT trim(stations[1], ' ') AS origin, trim(stations[-1], ' ') AS dest, count(DISTINCT itinerary_id) AS requests
    FROM itineraries
    WHERE len(stations) >= 2 AND stations[1] IS NOT NULL AND stations[-1] IS NOT NULL
    GROUP BY ALL
)
SELECT origin, dest, requests, CAST(count(route) AS INTEGER) AS route_count,
       coalesce(list(route ORDER BY priority) FILTER (route IS NOT NULL), []) AS routes,
       coalesce(list(distance_km ORDER BY priority) FILTER (route IS NOT NULL), []) AS distances_km
FROM asked LEFT JOIN guide_publish USING (origin, dest)
GROUP BY origin, dest, requests
