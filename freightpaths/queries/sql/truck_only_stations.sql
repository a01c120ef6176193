-- Truck lane ends that handle no air freight.
-- uses: stripped_truck_lanes, station_dimension
SELECT code FROM (SELECT unnest([origin, dest]) AS code FROM stripped_truck_lanes) WHERE code <> ''
EXCEPT
SELECT code FROM station_dimension WHERE inbound OR outbound
