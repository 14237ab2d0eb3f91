-- The six dimension business keys of each staging listing.
SELECT listing_id,
       md5(coalesce(model, '') || '_' || coalesce(year_raw, '')) AS model_bk,
       md5(coalesce(location, '')) AS location_bk,
       md5(coalesce(seller, '')) AS seller_bk,
       md5(coalesce(origin, '')) AS origin_bk,
       md5(coalesce(condition, '')) AS condition_bk,
       md5(coalesce(body_style, '')) AS body_style_bk
FROM staging_listings
