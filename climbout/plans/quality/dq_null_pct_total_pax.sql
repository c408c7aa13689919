SELECT floor(1000 * (count(*) - count(total_pax)) / nullif(count(*), 0) + 0.5) / 10
    AS pct_null_total_pax
FROM ${fact_airport_monthly}
