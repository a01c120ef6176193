-- Counts of stations, lanes and edges.
-- uses: station_dimension, truck_only_stations, lane_statistics, station_distances, flight_nodes, network_edges
SELECT count(lat) AS located_stations,
       count(*) FILTER (inbound) AS inbound_stations,
       count(*) FILTER (outbound) AS outbound_stations,
       count(*) FILTER (inbound OR outbound) AS freight_stations,
       count(*) FILTER (customs) AS customs_stations,
       (SELECT count(*) FROM truck_only_stations) AS truck_only_stations,
       (SELECT count(*) FROM lane_statistics) AS lanes,
       (SELECT count(*) FROM lane_statistics ANTI JOIN station_distances USING (origin, dest))
           AS lanes_without_distance,
       (SELECT count(*) FROM flight_nodes) AS flight_nodes,
       (SELECT count(*) FROM network_edges WHERE mode = 'F') AS flight_edges,
       (SELECT count(*) FROM network_edges WHERE mode = 'T') AS truck_edges
FROM station_dimension
