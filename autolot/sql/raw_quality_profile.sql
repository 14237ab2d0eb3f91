-- NULLs, missing-value tokens, blanks and over-long values per batch and raw column.
WITH r AS (SELECT DISTINCT ON (batch_id, source_seq) * FROM raw_listings)
    SELECT batch_id, 'type_year' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE type_year IS NULL) AS null_count,
           count(*) FILTER (WHERE type_year IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE type_year = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(type_year) > 255) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'model' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE model IS NULL) AS null_count,
           count(*) FILTER (WHERE model IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE model = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(model) > 512) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'price_raw' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE price_raw IS NULL) AS null_count,
           count(*) FILTER (WHERE price_raw IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE price_raw = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(price_raw) > 255) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'location' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE location IS NULL) AS null_count,
           count(*) FILTER (WHERE location IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE location = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(location) > 255) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'seller' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE seller IS NULL) AS null_count,
           count(*) FILTER (WHERE seller IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE seller = '') AS blank_count,
           CAST(0 AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'link' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE link IS NULL) AS null_count,
           count(*) FILTER (WHERE link IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE link = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(link) > 1024) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'posted_raw' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE posted_raw IS NULL) AS null_count,
           count(*) FILTER (WHERE posted_raw IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE posted_raw = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(posted_raw) > 50) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'views_raw' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE views_raw IS NULL) AS null_count,
           count(*) FILTER (WHERE views_raw IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE views_raw = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(views_raw) > 50) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'km_raw' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE km_raw IS NULL) AS null_count,
           count(*) FILTER (WHERE km_raw IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE km_raw = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(km_raw) > 50) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'condition' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE condition IS NULL) AS null_count,
           count(*) FILTER (WHERE condition IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE condition = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(condition) > 128) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'origin' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE origin IS NULL) AS null_count,
           count(*) FILTER (WHERE origin IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE origin = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(origin) > 128) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'body_style' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE body_style IS NULL) AS null_count,
           count(*) FILTER (WHERE body_style IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE body_style = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(body_style) > 128) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'engine' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE engine IS NULL) AS null_count,
           count(*) FILTER (WHERE engine IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE engine = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(engine) > 128) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'exterior_color' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE exterior_color IS NULL) AS null_count,
           count(*) FILTER (WHERE exterior_color IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE exterior_color = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(exterior_color) > 128) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'interior_color' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE interior_color IS NULL) AS null_count,
           count(*) FILTER (WHERE interior_color IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE interior_color = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(interior_color) > 128) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'seats_raw' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE seats_raw IS NULL) AS null_count,
           count(*) FILTER (WHERE seats_raw IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE seats_raw = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(seats_raw) > 32) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'doors_raw' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE doors_raw IS NULL) AS null_count,
           count(*) FILTER (WHERE doors_raw IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE doors_raw = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(doors_raw) > 32) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
UNION ALL
    SELECT batch_id, 'year_raw' AS column_name, count(*) AS "rows",
           count(*) FILTER (WHERE year_raw IS NULL) AS null_count,
           count(*) FILTER (WHERE year_raw IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_count,
           count(*) FILTER (WHERE year_raw = '') AS blank_count,
           CAST(count(*) FILTER (WHERE length(year_raw) > 32) AS BIGINT) AS long_count
    FROM r GROUP BY batch_id
