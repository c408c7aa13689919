SELECT * FROM (
    SELECT 'fact_airport_monthly' AS fact_name, airport_id, date_key, measure,
        sum(value_num) AS exact_sum
    FROM ${listed_monthly_rows}
    GROUP BY ALL
    UNION ALL
    SELECT 'fact_airline_monthly', NULL, period_key, measure, sum(value_num)
    FROM ${typed_staging}
    WHERE source_name = 'airline' AND geo = 'Canada' AND period_key >= 201901
    GROUP BY ALL
)
WHERE measure <> 'load_factor' AND exact_sum <> trunc(exact_sum)
