-- The rows of the three facts, each with all its measures as one text.
SELECT 'fact_airport_annual' AS fact_name, airport_id, year AS period, year, total_pax AS passengers,
    fact::VARCHAR AS content
FROM ${fact_airport_annual} AS fact
UNION ALL
SELECT 'fact_airport_monthly', airport_id, date_key, date_key // 100, total_pax, fact::VARCHAR
FROM ${fact_airport_monthly} AS fact
UNION ALL
SELECT 'fact_airline_monthly', NULL, date_key, date_key // 100, passengers, fact::VARCHAR
FROM ${fact_airline_monthly} AS fact
