-- What each flown home station would add as one more gateway.
-- uses: paths_but_for_gateways, strict_flight_paths, flight_nodes
WITH opened AS (
    SELECT closed_connections[1] AS code, origin || '-' || dest AS market, wb_available, had
    FROM paths_but_for_gateways
    LEFT JOIN (SELECT origin, dest, max(wb_available) AS had FROM strict_flight_paths GROUP BY ALL) USING (origin, dest)
    WHERE len(closed_connections) = 1
)
SELECT code, count(market) AS new_paths, count(DISTINCT market) AS markets_touched,
       count(DISTINCT market) FILTER (had IS NULL) AS new_markets,
       count(DISTINCT market) FILTER (wb_available > coalesce(had, 0)) AS new_widebody_markets
FROM flight_nodes LEFT JOIN opened USING (code)
WHERE country = 'US' AND NOT gateway
GROUP BY code
