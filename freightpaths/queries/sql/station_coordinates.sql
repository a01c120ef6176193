-- One position per station, from its last usable line. West is positive.
WITH fields AS (
    SELECT line_no,
           regexp_replace(line[1:3], '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS code,
           list_transform(
               [line[34:35], line[36:37], line[38:39], line[41:43], line[44:45], line[46:47]],
               lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?[0-9]+ *') THEN CAST(trim(x) AS INTEGER) END
           ) AS n,
           line[40:40] AS north_south,
           line[48:48] AS east_west
    FROM station_lines
)
SELECT code,
       (n[1] + n[2] / 60 + n[3] / 3600) * CASE north_south WHEN 'S' THEN -1 ELSE 1 END AS lat,
       (n[4] + n[5] / 60 + n[6] / 3600) * CASE east_west WHEN 'E' THEN -1 ELSE 1 END AS lon
FROM fields
WHERE code <> '' AND list_count(n) = 6
QUALIFY line_no = max(line_no) OVER (PARTITION BY code)
