SELECT year, months, amount AS revenue, baseline AS baseline_revenue, recovery_pct
FROM ${airline_recovery}
WHERE measure = 'total_revenue'
