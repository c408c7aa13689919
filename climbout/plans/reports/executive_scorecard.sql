WITH sums AS (
    SELECT airport_id, iata_code, city,
        sum(total_pax) FILTER (year = 2024)::BIGINT AS total_pax,
        sum(total_pax) FILTER (year = 2019)::BIGINT AS baseline_pax,
        sum(total_pax) FILTER (year = 2023)::BIGINT AS prior_pax,
        sum(intl_pax) FILTER (year = 2024) AS intl_pax
    FROM airport_list LEFT JOIN ${fact_airport_annual} USING (airport_id)
    GROUP BY GROUPING SETS ((airport_id, iata_code, city), ())
), card AS (
    SELECT if(airport_id IS NULL, 'system', 'airport') AS scope, * EXCLUDE (intl_pax),
        100e0 * total_pax / nullif(baseline_pax, 0) AS recovery_pct,
        100e0 * (total_pax - prior_pax) / nullif(prior_pax, 0) AS yoy_pct,
        100e0 * intl_pax / nullif(total_pax, 0) AS intl_pct
    FROM sums
)
SELECT *,
    CASE WHEN scope = 'airport' AND recovery_pct IS NOT NULL
         THEN rank() OVER (PARTITION BY scope ORDER BY recovery_pct DESC NULLS LAST)
    END AS recovery_rank
FROM card
