SELECT airport_id, year, replace(measure, '_pax', '') AS sector, amount AS pax,
    baseline AS baseline_pax, amount - baseline AS change_pax,
    100e0 * amount / nullif(baseline, 0) AS recovery_pct
FROM ${annual_measures_with_baseline}
WHERE measure IN ('domestic_pax', 'transborder_pax', 'intl_pax')
