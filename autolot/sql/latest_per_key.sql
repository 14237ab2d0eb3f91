-- Winning (greatest) and first position and distinct positions per batch and link.
SELECT batch_id, link, max(source_seq) AS source_seq, min(source_seq) AS first_seq,
       count(DISTINCT source_seq) AS sightings
FROM raw_listings
GROUP BY batch_id, link
