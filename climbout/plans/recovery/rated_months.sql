-- The months from 2020 that have a total and a baseline above 0.
SELECT * FROM ${monthly_with_baseline}
WHERE date_key >= 202001 AND total_pax IS NOT NULL AND baseline_pax > 0
