-- Rows landed at or after midnight following their crawl day, per batch.
WITH r AS (SELECT DISTINCT batch_id, source_seq, landed_at FROM raw_listings),
c AS (SELECT *, CAST(strptime(CAST(batch_id AS VARCHAR), '%Y%m%d') AS DATE) + INTERVAL 1 DAY AS cutoff FROM r)
SELECT batch_id, count(*) AS "rows",
       count(*) FILTER (WHERE landed_at >= cutoff) AS late_rows,
       max(CAST(floor(epoch(landed_at) - epoch(cutoff)) AS BIGINT)) FILTER (WHERE landed_at >= cutoff) AS max_delay_seconds
FROM c
GROUP BY batch_id
