SELECT airport_id, date_key, iata_code, city,
    monthname(make_date(year, date_key % 100, 1)) AS month_name,
    total_pax, baseline_pax, prior_pax, recovery_pct,
    100e0 * (total_pax - prior_pax) / nullif(prior_pax, 0) AS yoy_pct,
    100e0 * domestic_pax / nullif(total_pax, 0) AS domestic_pct,
    100e0 * transborder_pax / nullif(total_pax, 0) AS transborder_pct,
    100e0 * intl_pax / nullif(total_pax, 0) AS intl_pct
FROM ${monthly_with_baseline} JOIN airport_list USING (airport_id)
WHERE year IN (2024, 2025, 2026)
