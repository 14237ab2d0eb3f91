-- Price band of each staging listing's cleaned price (zero is NULL).
WITH c AS (SELECT listing_id, nullif(price, 0) AS p FROM staging_listings)
SELECT listing_id,
       CASE WHEN p IS NULL THEN 'Unknown' WHEN p < 200000000 THEN '<200M' WHEN p <= 500000000 THEN '200-500M'
            WHEN p <= 1000000000 THEN '500M-1T' ELSE '>1T' END AS bucket_label,
       CAST(CASE WHEN p IS NULL THEN NULL WHEN p < 200000000 THEN 0 WHEN p <= 500000000 THEN 200000000
            WHEN p <= 1000000000 THEN 500000000 ELSE 1000000000 END AS BIGINT) AS bucket_min,
       CAST(CASE WHEN p IS NULL THEN NULL WHEN p < 200000000 THEN 199999999 WHEN p <= 500000000 THEN 500000000
            WHEN p <= 1000000000 THEN 1000000000 ELSE NULL END AS BIGINT) AS bucket_max
FROM c
