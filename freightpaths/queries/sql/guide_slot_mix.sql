-- What fills each slot of the interleaved ranking.
-- uses: interleaved_pool
SELECT slot, pool, mode, stops, count(*) AS row_count FROM interleaved_pool GROUP BY ALL
