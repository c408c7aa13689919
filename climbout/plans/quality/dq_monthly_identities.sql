WITH monthly AS ${fact_airport_monthly}, rules AS (
    SELECT airport_id, date_key, 'sectors' AS rule_name,
        domestic_pax + transborder_pax + intl_pax AS component_sum, total_pax AS published_total
    FROM monthly
    UNION ALL
    SELECT airport_id, date_key, 'screened', total_pax + non_pax, total_screened FROM monthly
)
SELECT *, component_sum - published_total AS variance FROM rules WHERE variance <> 0
