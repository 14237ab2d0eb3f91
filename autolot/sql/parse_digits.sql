-- Each distinct conformed km or view-count text and the number its ASCII digits form.
WITH t AS (
    SELECT CASE WHEN km_raw IS NULL OR km_raw IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN '' ELSE km_raw END AS text FROM raw_listings
    UNION
    SELECT CASE WHEN views_raw IS NULL OR views_raw IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN '' ELSE views_raw END AS text FROM raw_listings
)
SELECT text, TRY_CAST(nullif(regexp_replace(text, '[^0-9]', '', 'g'), '') AS INTEGER) AS value
FROM t
