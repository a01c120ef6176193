-- Every pair of stations whose distance some statement needs.
-- uses: lane_statistics, stripped_truck_lanes, manual_route_parse, station_coordinates
WITH served AS (
    SELECT unnest([origin, dest]) AS code FROM lane_statistics
    UNION SELECT unnest([origin, dest]) FROM stripped_truck_lanes
), sequences AS (
    SELECT string_split(route, '-') AS s FROM manual_route_parse
    UNION SELECT string_split(trim(route, ' '), '-') FROM current_routes
    UNION SELECT [stations[1], stations[-1]] FROM itineraries
)
SELECT a.code AS origin, b.code AS dest FROM served a JOIN served b ON a.code <> b.code
UNION SELECT s[1], s[-1] FROM sequences
UNION SELECT unnest(s[:-2]), unnest(s[2:]) FROM sequences
UNION SELECT a.code, b.code
FROM station_coordinates a JOIN station_coordinates b
  ON sin(radians(a.lat)) * sin(radians(b.lat))
     + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)) > cos(radians(5))
WHERE b.code IN (SELECT code FROM served)
