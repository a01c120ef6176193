-- Relaxed picks that broke a station rule, with the best candidate that would not have.
-- uses: relaxed_candidates
WITH lawful AS (
    SELECT origin, dest, first(route ORDER BY circuity, route) AS runner_up_route, min(circuity) AS runner_up_circuity
    FROM relaxed_candidates WHERE gateway_ok AND country_ok GROUP BY origin, dest
)
SELECT origin, dest, route, circuity, gateway_ok, country_ok, runner_up_route, runner_up_circuity
FROM relaxed_candidates LEFT JOIN lawful USING (origin, dest)
WHERE picked AND NOT (gateway_ok AND country_ok)
