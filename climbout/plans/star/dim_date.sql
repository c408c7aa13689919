WITH latest AS (
    SELECT greatest(max(period_key), 201901) AS last_key
    FROM ${typed_staging}
    WHERE source_name = 'monthly'
), days AS (
    SELECT unnest(generate_series(DATE '2019-01-01', make_date(last_key // 100, last_key % 100, 1),
                                  INTERVAL 1 MONTH)) AS day
    FROM latest
)
SELECT (year(day) * 100 + month(day))::INT AS date_key, year(day)::INT AS year,
    month(day)::INT AS month_num, monthname(day) AS month_name, quarter(day)::INT AS quarter,
    (year(day) = 2019)::INT AS is_baseline, (year(day) = 2020)::INT AS is_pandemic
FROM days
