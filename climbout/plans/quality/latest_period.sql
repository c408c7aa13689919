WITH latest AS (
    SELECT airport_id, max(date_key) FILTER (total_pax IS NOT NULL) AS latest_key
    FROM airport_list LEFT JOIN ${fact_airport_monthly} USING (airport_id)
    GROUP BY ALL
)
SELECT airport_id, latest_key,
    (latest_key // 100 - 2019) * 12 + latest_key % 100 - 1 AS month_offset,
    (SELECT count(*) - 1 FROM ${dim_date})::INT - month_offset AS months_behind
FROM latest
