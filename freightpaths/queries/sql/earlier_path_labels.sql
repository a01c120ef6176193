-- The labels of the earlier system's paths.
-- uses: earlier_path_lists
SELECT stage, path, CAST(len(path) - 2 AS INTEGER) AS stops, array_to_string(path, '-') AS route,
       '"' || array_to_string(path, ',') || '"' AS list_label,
       array_to_string([trim(x, ' ') FOR x IN path], '') AS compact_label,
       origin || dest AS market_key
FROM earlier_path_lists
