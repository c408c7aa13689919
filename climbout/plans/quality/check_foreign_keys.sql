WITH edited AS ${merge_airport_edits}, calendar AS ${dim_date}, monthly AS ${fact_airport_monthly}
SELECT 'fact_airport_annual' AS fact_name, 'airport_id' AS column_name, count(*) AS orphan_rows,
    count(DISTINCT airport_id) AS orphan_keys
FROM ${fact_airport_annual} ANTI JOIN edited USING (airport_id)
UNION ALL
SELECT 'fact_airport_monthly', 'airport_id', count(*), count(DISTINCT airport_id)
FROM monthly ANTI JOIN edited USING (airport_id)
UNION ALL
SELECT 'fact_airport_monthly', 'date_key', count(*), count(DISTINCT date_key)
FROM monthly ANTI JOIN calendar USING (date_key)
UNION ALL
SELECT 'fact_airline_monthly', 'date_key', count(*), count(DISTINCT date_key)
FROM ${fact_airline_monthly} ANTI JOIN calendar USING (date_key)
