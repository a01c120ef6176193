-- The published routes, markets and first choices on every edge.
-- uses: network_edges, guide_route_legs
SELECT e.origin, e.dest, e.mode, e.freq, e.wb, count(DISTINCT route) AS routes,
       count(DISTINCT l.origin || '-' || l.dest) AS markets,
       count(DISTINCT route) FILTER (priority = 1) AS first_choices
FROM network_edges e LEFT JOIN guide_route_legs l ON e.origin = leg_origin AND e.dest = leg_dest AND e.mode = l.mode
GROUP BY ALL
