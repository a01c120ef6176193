-- The most direct relaxed wide-body path of each market that needs one, if it passes the station rules.
-- uses: relaxed_candidates
SELECT origin, dest, route, stops, distance, circuity, tot_freq, tot_wb, wb_available
FROM relaxed_candidates
WHERE picked AND gateway_ok AND country_ok
