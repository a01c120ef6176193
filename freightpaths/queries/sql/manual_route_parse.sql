-- The status and route of every line of the hand-kept route file.
WITH fields AS (
    SELECT line_no,
           list_transform(
               [line, line[1:3], line[4:6], line[7:9], line[10:12]],
               lambda x: regexp_replace(x, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')
           ) AS f
    FROM manual_route_lines
)
SELECT line_no,
       CASE WHEN length(f[1]) < 9 THEN 'short'
            WHEN length(f[2] || f[3] || f[4]) < 9 THEN 'bad_code'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN f[2] END AS origin,
       CASE WHEN status = 'ok' THEN f[3] END AS dest,
       CASE WHEN status = 'ok'
            THEN concat_ws('-', f[2], f[4], CASE WHEN length(f[5]) = 3 THEN f[5] END, f[3]) END AS route,
       CASE WHEN status = 'ok' THEN 1 + CAST(length(f[5]) = 3 AS INTEGER) END AS stops
FROM fields
