-- The long list of up to thirty routes per market.
-- uses: interleaved_pool
SELECT origin, dest, route, "position" AS priority, distance_km FROM interleaved_pool WHERE "position" <= 30
