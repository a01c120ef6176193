-- The versions of every route after the new guide has been merged into the earlier one.
-- uses: earlier_guide_load, guide_publish
WITH before AS (
    SELECT origin, dest, route, min(priority) AS priority
    FROM earlier_guide_load
    WHERE origin || dest || route || priority IS NOT NULL
    GROUP BY ALL
), after AS (
    SELECT origin, dest, route, priority FROM guide_publish
)
SELECT *, DATE '2023-12-01' AS valid_from, DATE '2024-01-01' AS valid_to FROM (FROM before EXCEPT FROM after)
UNION ALL SELECT *, DATE '2023-12-01', NULL FROM (FROM before INTERSECT FROM after)
UNION ALL SELECT *, DATE '2024-01-01', NULL FROM (FROM after EXCEPT FROM before)
