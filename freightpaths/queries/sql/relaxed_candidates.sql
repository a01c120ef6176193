-- The wide-body paths within the relaxed limits, in the markets that need one, with the pick marked.
-- uses: simple_flight_paths, markets_without_widebody
SELECT *, len(closed_connections) = 0 AS gateway_ok,
       row_number() OVER (PARTITION BY origin, dest ORDER BY circuity, route) = 1 AS picked
FROM simple_flight_paths SEMI JOIN markets_without_widebody USING (origin, dest)
WHERE wb_available = 1 AND circuity <= 3 AND distance <= 7000
  AND (stops < 2
       OR (circuity < 3 AND coalesce(front_circuity, 0) <= 1.5 AND coalesce(back_circuity, 0) <= 1.5)
       OR (circuity < 1.7 AND coalesce(front_circuity, 0) <= 2 AND coalesce(back_circuity, 0) <= 2))
