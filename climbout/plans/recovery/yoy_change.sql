WITH annual AS ${fact_airport_annual}, compared AS (
    SELECT 'year' AS grain, now.airport_id, now.year AS period_key, now.total_pax,
        earlier.total_pax AS prior_pax
    FROM annual AS now LEFT JOIN annual AS earlier
        ON earlier.airport_id = now.airport_id AND earlier.year = now.year - 1
    UNION ALL
    SELECT 'month', airport_id, date_key, total_pax, prior_pax FROM ${monthly_with_baseline}
)
SELECT *, 100e0 * (total_pax - prior_pax) / nullif(prior_pax, 0) AS yoy_pct FROM compared
