-- Warehouse measures of each staging listing.
SELECT listing_id,
       nullif(price, 0) AS price,
       CAST(nullif(km, 0) AS BIGINT) AS km,
       nullif(views, 0) AS views,
       nullif(TRY_CAST(nullif(regexp_replace(seats_raw, '[^0-9]', '', 'g'), '') AS INTEGER), 0) AS seats,
       nullif(TRY_CAST(nullif(regexp_replace(doors_raw, '[^0-9]', '', 'g'), '') AS INTEGER), 0) AS doors,
       CASE WHEN regexp_full_match(year_raw, '[0-9]{1,9}') THEN CAST(year_raw AS INTEGER) END AS year
FROM staging_listings
