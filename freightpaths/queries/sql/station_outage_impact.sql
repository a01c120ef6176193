-- How much of the guide depends on each connecting station.
-- uses: guide_publish
WITH uses AS (
    SELECT origin, dest, priority, published, unnest(list_distinct(string_split(route, '-')[2:-2])) AS code
    FROM (SELECT *, max(priority) OVER (PARTITION BY origin, dest) AS published FROM guide_publish)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY origin, dest, code) AS through FROM uses WHERE code NOT IN (origin, dest)
)
SELECT code, count(*) AS routes, count(DISTINCT (origin, dest)) AS markets,
       count(*) FILTER (priority = 1) AS first_choice_markets,
       count(*) FILTER (priority = 1 AND through = published) AS stranded_markets
FROM counted
GROUP BY code
