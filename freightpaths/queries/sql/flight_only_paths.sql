-- Strict, relaxed and manual paths together, with their provenance and grade.
-- uses: strict_flight_paths, widebody_recovery_paths, manual_paths
SELECT *, 1 AS source_priority FROM strict_flight_paths
UNION ALL SELECT *, 99, 1 FROM widebody_recovery_paths
UNION ALL SELECT *, 999, 2 FROM manual_paths
