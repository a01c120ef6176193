-- Why a market between flown stations has no path.
-- uses: market_distances, all_paths, simple_flight_paths, flight_path_candidates
SELECT origin, dest, gcd,
       CASE WHEN gcd IS NULL THEN 'no_distance'
            WHEN max_circuity IS NULL THEN 'no_band'
            WHEN NOT EXISTS (FROM simple_flight_paths p WHERE p.origin = m.origin AND p.dest = m.dest)
                THEN 'not_connected'
            WHEN NOT EXISTS (FROM flight_path_candidates p WHERE p.origin = m.origin AND p.dest = m.dest)
                THEN 'too_circuitous'
            ELSE 'rules' END AS reason
FROM market_distances m ANTI JOIN all_paths USING (origin, dest)
