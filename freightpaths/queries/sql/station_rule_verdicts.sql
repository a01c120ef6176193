-- The connection rules for every route in use today.
-- uses: sequence_verdicts
SELECT route, CAST(len(stations) - 2 AS INTEGER) AS stops, truck_only_ok, gateway_ok, country_ok, valid
FROM (SELECT DISTINCT trim(route, ' ') AS route FROM current_routes WHERE contains(route, '-'))
JOIN sequence_verdicts ON stations = string_split(route, '-')
