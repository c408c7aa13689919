SELECT floor(1000 * (count(*) - count(total_revenue)) / nullif(count(*), 0) + 0.5) / 10
    AS pct_null_revenue
FROM ${fact_airline_monthly}
