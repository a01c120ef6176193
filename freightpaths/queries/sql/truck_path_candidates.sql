-- Base paths with a truck at either or both ends, scored leg by leg.
-- uses: truck_base_pool, network_edges, station_dimension, station_distances
WITH trucks AS (
    SELECT origin, dest FROM network_edges WHERE mode = 'T'
), extended AS (
    SELECT t.origin || '-' || route AS route, 1 AS preference, 'front' AS truck_position
    FROM truck_base_pool b JOIN trucks t ON t.dest = b.origin
    UNION ALL
    SELECT route || '-' || t.dest, 2, 'end' FROM truck_base_pool b JOIN trucks t ON t.origin = b.dest
    UNION ALL
    SELECT f.origin || '-' || route || '-' || t.dest, 3, 'both'
    FROM truck_base_pool b JOIN trucks f ON f.dest = b.origin JOIN trucks t ON t.origin = b.dest
), legs AS (
    SELECT *, CASE WHEN (i = 1 AND truck_position <> 'end') OR (i = len(s) - 1 AND truck_position <> 'front')
                   THEN 'T' ELSE 'F' END AS mode
    FROM (SELECT *, string_split(route, '-') AS s, unnest(range(1, len(s))) AS i FROM extended)
), scored AS (
    SELECT s[1] AS origin, s[-1] AS dest, route, CAST(len(s) - 2 AS INTEGER) AS stops, preference, truck_position,
           list_reduce(list(e.distance ORDER BY i), lambda x, y: x + y) AS distance,
           list_reduce(list(e.freq ORDER BY i), lambda x, y: x + y) AS tot_freq,
           list_reduce(list(e.wb ORDER BY i), lambda x, y: x + y) AS tot_wb
    FROM legs l
    JOIN network_edges e ON e.origin = s[i] AND e.dest = s[i + 1] AND e.mode = l.mode
    JOIN station_dimension d ON d.code = e.origin
    WHERE i = 1 OR d.country <> 'US' OR d.gateway
    GROUP BY s, route, preference, truck_position
    HAVING count(*) = len(s) - 1
)
SELECT origin, dest, route, stops, distance, distance / gcd AS circuity, tot_freq, tot_wb,
       CAST(tot_wb > 0.05 AS INTEGER) AS wb_available, truck_position
FROM scored JOIN station_distances USING (origin, dest)
WHERE circuity <= max_circuity
QUALIFY preference = min(preference) OVER (PARTITION BY route)
