-- Links sighted, first seen (not already in staging) and last seen per batch.
WITH per AS (SELECT DISTINCT batch_id, link FROM raw_listings),
span AS (SELECT link, min(batch_id) AS f, max(batch_id) AS l FROM per GROUP BY link),
fresh AS (SELECT f, count(*) AS n FROM span WHERE link NOT IN (SELECT link FROM staging_listings) GROUP BY f),
last AS (SELECT l, count(*) AS n FROM span GROUP BY l),
sighted AS (SELECT batch_id, count(*) AS n FROM per GROUP BY batch_id)
SELECT s.batch_id, s.n AS sighted, coalesce(fresh.n, 0) AS first_seen, coalesce(last.n, 0) AS last_seen
FROM sighted s LEFT JOIN fresh ON fresh.f = s.batch_id LEFT JOIN last ON last.l = s.batch_id
