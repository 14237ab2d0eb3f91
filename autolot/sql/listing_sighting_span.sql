-- First and last batch, distinct days and sightings per link, copies counted once.
WITH r AS (SELECT DISTINCT batch_id, source_seq, link FROM raw_listings)
SELECT link, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(DISTINCT batch_id) AS days_seen, count(*) AS sightings
FROM r
GROUP BY link
