-- Truck lanes with the white space around their ends removed, one row per raw lane.
-- uses: truck_lanes
SELECT regexp_replace(origin, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS origin,
       regexp_replace(dest, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS dest
FROM truck_lanes
