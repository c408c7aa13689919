-- The rows of the three facts, with their passengers and their headline amount.
SELECT 'fact_airport_annual' AS fact_name, year AS period, year, total_pax AS passengers,
    total_pax AS amount
FROM ${fact_airport_annual}
UNION ALL
SELECT 'fact_airport_monthly', date_key, date_key // 100, total_pax, total_pax
FROM ${fact_airport_monthly}
UNION ALL
SELECT 'fact_airline_monthly', date_key, date_key // 100, passengers, total_revenue
FROM ${fact_airline_monthly}
