WITH stored AS (
    SELECT fact_name AS stored_in, period, passengers FROM ${all_fact_rows}
    UNION ALL SELECT 'dim_airport', NULL, NULL FROM airport_list
    UNION ALL SELECT 'dim_date', date_key, NULL FROM ${dim_date}
), quarantine AS (
    SELECT count(*)
    FROM ${typed_staging}
    WHERE source_name = 'monthly' AND period_key IS NULL
        AND geo IN (SELECT geo_name_monthly FROM airport_list)
)
SELECT table_name, count(stored_in) AS row_count, min(period) AS first_period,
    max(period) AS last_period, sum(passengers)::BIGINT AS control_total,
    if(table_name = 'fact_airport_monthly', (FROM quarantine), 0) AS quarantined_rows
FROM (VALUES ('dim_airport'), ('dim_date'), ('fact_airport_annual'), ('fact_airport_monthly'),
             ('fact_airline_monthly')) AS star(table_name)
LEFT JOIN stored ON stored_in = table_name
GROUP BY table_name
