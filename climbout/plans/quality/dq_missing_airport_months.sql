WITH monthly AS ${fact_airport_monthly}, expected AS (
    SELECT airport_id, unnest((SELECT list(date_key) FROM ${dim_date})) AS date_key
    FROM airport_list
), spans AS (
    SELECT airport_id, min(date_key) AS first_key, max(date_key) AS last_key
    FROM monthly GROUP BY ALL
)
SELECT airport_id, date_key,
    CASE WHEN first_key IS NULL THEN 'never_reported' WHEN date_key < first_key THEN 'before_first'
         WHEN date_key > last_key THEN 'after_last' ELSE 'inside' END AS gap_kind
FROM expected ANTI JOIN monthly USING (airport_id, date_key) LEFT JOIN spans USING (airport_id)
