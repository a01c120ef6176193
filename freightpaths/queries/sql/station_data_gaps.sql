-- Codes in use that the station tables describe incompletely.
-- uses: operated_flights, stripped_truck_lanes, station_dimension
WITH used AS (
    SELECT code, count(*) FILTER (flown) AS flight_rows, count(*) FILTER (NOT flown) AS truck_lanes
    FROM (
        SELECT unnest(list_distinct([origin, dest])) AS code, true AS flown FROM operated_flights
        UNION ALL SELECT unnest(list_distinct([origin, dest])), false FROM stripped_truck_lanes
    )
    WHERE code <> ''
    GROUP BY code
)
SELECT code, lat IS NULL AS no_coordinates, coalesce(country, '') = '' AS no_country,
       (inbound OR outbound) IS NOT TRUE AS no_freight, (gateway AND NOT customs) IS TRUE AS gateway_without_customs,
       flight_rows, truck_lanes
FROM used LEFT JOIN station_dimension USING (code)
WHERE no_coordinates OR no_country OR no_freight OR gateway_without_customs
