-- Position, country and flags of every station named in any station table.
-- uses: station_coordinates
WITH products AS (
    SELECT regexp_replace(code, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS code,
           trim(product_type, ' ') <> 'MAIL' AS freight, trim(direction, ' ') AS direction
    FROM station_products
), facilities AS (
    SELECT regexp_replace(code, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS code,
           trim(facility_type, ' ') = 'CUSTOMS' AND trim(customs_port, ' ') = 'Y' AS customs
    FROM station_facilities
), master AS (
    SELECT regexp_replace(code, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS code,
           regexp_replace(country, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS country,
           trim(gateway, ' ') = 'Y' AS gateway
    FROM station_master
), codes AS (
    SELECT code FROM station_coordinates UNION SELECT code FROM products
    UNION SELECT code FROM facilities UNION SELECT code FROM master
)
SELECT c.code, p.lat, p.lon,
       coalesce((SELECT max(country) FROM master m WHERE m.code = c.code), '') AS country,
       EXISTS (FROM products x WHERE x.code = c.code AND freight AND direction IN ('I', 'B')) AS inbound,
       EXISTS (FROM products x WHERE x.code = c.code AND freight AND direction IN ('O', 'B')) AS outbound,
       EXISTS (FROM facilities x WHERE x.code = c.code AND x.customs) AS customs,
       EXISTS (FROM master x WHERE x.code = c.code AND x.gateway) AS gateway
FROM codes c LEFT JOIN station_coordinates p ON p.code = c.code
WHERE c.code <> ''
