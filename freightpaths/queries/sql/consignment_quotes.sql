-- The published route by which each consignment arrives first.
-- uses: guide_route_legs, timed_flights
WITH RECURSIVE consignments AS (
    SELECT demand_id, trim(origin, ' ') AS origin, trim(dest, ' ') AS dest, ship_date, weight_kg
    FROM freight_demand
    WHERE weight_kg > 0 AND COLUMNS(*) IS NOT NULL
), moved(demand_id, weight_kg, route, priority, legs, arrival) AS (
    SELECT demand_id, weight_kg, route, priority, 0, ship_date - INTERVAL 2 HOUR
    FROM consignments JOIN guide_route_legs USING (origin, dest)
    WHERE leg_no = 1
    UNION ALL
    SELECT demand_id, weight_kg, m.route, m.priority, leg_no,
           min(IF(mode = 'T', arrival + to_minutes(120 + CAST(ceil(distance * 1.5e0) AS BIGINT)), arr_gmt))
    FROM moved m
    JOIN guide_route_legs l ON l.route = m.route AND leg_no = legs + 1
    LEFT JOIN timed_flights f
        ON f.origin = leg_origin AND f.dest = leg_dest AND dep_gmt >= arrival + INTERVAL 2 HOUR
       AND widebody >= CAST(weight_kg > 2000 AS INTEGER)
    GROUP BY ALL
), quotes AS (
    SELECT demand_id, IF(count(arrival) > 0, 'ok', 'no_service') AS status,
           first(route ORDER BY arrival, priority) FILTER (arrival IS NOT NULL) AS best_route,
           first(priority ORDER BY arrival, priority) FILTER (arrival IS NOT NULL) AS best_priority,
           min(arrival) AS best_arrival, min(arrival) FILTER (priority = 1) AS first_choice_arrival
    FROM moved
    WHERE legs = len(string_split(route, '-')) - 1
    GROUP BY demand_id
)
SELECT demand_id, origin, dest, coalesce(status, 'no_route') AS status, best_route AS route,
       best_priority AS priority, best_arrival AS arrival, first_choice_arrival
FROM consignments LEFT JOIN quotes USING (demand_id)
