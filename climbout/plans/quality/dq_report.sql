WITH sizes AS (
    SELECT (SELECT count(*) FROM airport_list) AS airports,
        (SELECT count(*) FROM ${dim_date}) AS months,
        (SELECT count(*) FROM ${fact_airport_monthly}) AS monthly_facts,
        (SELECT count(*) FROM ${fact_airport_annual}) AS annual_facts
), checks(check_name, can_fail, observed) AS (
    SELECT 'missing_airport_month_rows', true, airports * months - monthly_facts FROM sizes
    UNION ALL SELECT 'missing_airport_year_rows', true, airports * 6 - annual_facts FROM sizes
    UNION ALL SELECT 'orphan_airport_monthly_rows', true, * FROM ${dq_orphan_monthly_airports}
    UNION ALL SELECT 'orphan_airport_monthly_dates', true, * FROM ${dq_orphan_monthly_dates}
    UNION ALL SELECT 'orphan_airline_monthly_dates', true, * FROM ${dq_orphan_airline_dates}
    UNION ALL SELECT 'pct_null_total_pax', false, * FROM ${dq_null_pct_total_pax}
    UNION ALL SELECT 'pct_null_revenue', false, * FROM ${dq_null_pct_revenue}
    UNION ALL SELECT 'flagged_annual_rows', false, count(status) FROM stg_annual
    UNION ALL SELECT 'component_variance_rows', true, count(*) FROM ${dq_component_variance}
    UNION ALL SELECT 'nonpositive_total_rows', true, count(*) FROM ${dq_nonpositive_totals}
)
SELECT check_name, observed::DOUBLE AS observed, CASE WHEN can_fail THEN observed = 0 END AS passed
FROM checks
