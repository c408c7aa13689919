WITH years AS (
    SELECT year, count(total_pax) AS airports, sum(total_pax)::BIGINT AS total_pax
    FROM ${fact_airport_annual} GROUP BY year
)
SELECT *, 100e0 * total_pax / nullif(baseline_pax, 0) AS recovery_pct
FROM (SELECT *, (SELECT total_pax FROM years WHERE year = 2019) AS baseline_pax FROM years)
