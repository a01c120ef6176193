-- Flight edges and truck edges in one table.
-- uses: flight_edges, stripped_truck_lanes, station_distances, station_dimension
SELECT origin, dest, 'F' AS mode, distance, freq, wb, wb_available FROM flight_edges
UNION
SELECT l.origin, l.dest, 'T', m.gcd, 999, 0, 0
FROM stripped_truck_lanes l
JOIN station_distances m USING (origin, dest)
JOIN station_dimension o ON o.code = l.origin
JOIN station_dimension d ON d.code = l.dest
WHERE NOT (o.country = 'GB' AND d.country <> 'GB')
