-- The published guide: up to seven routes per market.
-- uses: export_pool
SELECT * FROM export_pool WHERE priority <= 7
