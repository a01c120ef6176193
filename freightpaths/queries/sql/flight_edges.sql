-- Flown lanes that have a length and are no export from a home station without customs.
-- uses: lane_statistics, station_distances, station_dimension
SELECT l.origin, l.dest, m.gcd AS distance, l.avg_freq AS freq, l.wb, l.wb_available
FROM lane_statistics l
JOIN station_distances m USING (origin, dest)
JOIN station_dimension o ON o.code = l.origin
JOIN station_dimension d ON d.code = l.dest
WHERE NOT (o.country = 'US' AND d.country <> 'US' AND NOT o.customs)
