WITH figures AS (
    SELECT airport_id, unit_id, period_key, sum(value_num) AS figure
    FROM ${typed_staging} JOIN airport_list ON geo = geo_name_monthly
    WHERE source_name = 'monthly' AND measure = 'total_pax'
        AND unit_id IS NOT NULL AND period_key IS NOT NULL AND value_num IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT airport_id, date_key, total_pax, unit_id, NOT bool_or(period_key = date_key) AS is_missing,
        arg_max(figure, period_key) FILTER (period_key < date_key) AS earlier
    FROM ${fact_airport_monthly} JOIN figures USING (airport_id)
    WHERE total_pax IS NOT NULL
    GROUP BY airport_id, date_key, total_pax, unit_id
    HAVING date_key BETWEEN min(period_key) AND max(period_key)
)
SELECT airport_id, date_key, total_pax, count(*) AS expected_units, count(*) FILTER (is_missing) AS missing_units,
    sum(earlier) FILTER (is_missing) AS missing_pax
FROM expected
GROUP BY ALL
HAVING missing_units > 0
