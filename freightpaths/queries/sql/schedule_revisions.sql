-- What each publication of a flight changed.
-- uses: flight_versions
SELECT op_carrier, op_flight, origin, dest, dep_date, dep_minute, published,
       lag(published) OVER w AS previous_published, equipment, lag(equipment) OVER w AS previous_equipment,
       CASE WHEN withdrawn AND NOT lag(withdrawn) OVER w THEN 'withdrawn'
            WHEN NOT withdrawn AND lag(withdrawn) OVER w THEN 'reinstated'
            WHEN equipment IS DISTINCT FROM lag(equipment) OVER w THEN 'equipment'
            ELSE 'none' END AS change,
       CAST(dep_date - published AS INTEGER) AS notice_days
FROM flight_versions
WINDOW w AS (PARTITION BY op_carrier, op_flight, origin, dest, dep_date, dep_minute ORDER BY published)
QUALIFY previous_published IS NOT NULL
