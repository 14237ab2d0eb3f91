-- Each distinct conformed posting-date text and its date when it is a real d/m/yyyy date.
WITH t AS (SELECT DISTINCT CASE WHEN posted_raw IS NULL OR posted_raw IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN '' ELSE posted_raw END AS posted_raw FROM raw_listings)
SELECT posted_raw,
       CASE WHEN regexp_full_match(posted_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(posted_raw, '%d/%m/%Y') AS DATE) END AS posted_date
FROM t
