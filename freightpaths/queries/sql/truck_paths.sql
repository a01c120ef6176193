-- The best new truck-assisted paths of each market.
-- uses: truck_path_candidates, flight_only_paths
SELECT * EXCLUDE (truck_position),
       EXISTS (FROM flight_only_paths p WHERE p.origin = c.origin AND p.dest = c.dest) AS served,
       CAST(row_number() OVER (
           PARTITION BY origin, dest ORDER BY wb_available DESC, stops, circuity, tot_wb DESC, tot_freq DESC, route
       ) AS INTEGER) AS truck_rank
FROM truck_path_candidates c
WHERE route NOT IN (SELECT route FROM flight_only_paths)
QUALIFY truck_rank <= 3
     OR (truck_rank <= 10 AND NOT EXISTS (FROM flight_only_paths p WHERE p.origin = c.origin AND p.dest = c.dest))
