-- The stations at either end of a flight edge.
-- uses: flight_edges, station_dimension
SELECT * FROM station_dimension WHERE code IN (SELECT unnest([origin, dest]) FROM flight_edges)
