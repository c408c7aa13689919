WITH airline AS ${fact_airline_monthly}
SELECT now.date_key, now.passengers, now.load_factor, now.total_revenue,
    base.passengers AS baseline_passengers, base.load_factor AS baseline_load_factor,
    base.total_revenue AS baseline_revenue,
    100e0 * now.passengers / nullif(base.passengers, 0) AS passenger_recovery_pct,
    100e0 * now.total_revenue / nullif(base.total_revenue, 0) AS revenue_recovery_pct
FROM airline AS now LEFT JOIN airline AS base ON base.date_key = 201900 + now.date_key % 100
WHERE now.date_key >= 202001
