SELECT CASE WHEN province IS NULL THEN 'system' WHEN city IS NULL THEN 'province'
            ELSE 'city' END AS scope,
    province, city, year, coalesce(quarter_no, 0) AS quarter,
    count(DISTINCT airport_id) AS airports,
    sum(total_pax)::BIGINT AS total_pax, sum(baseline_pax)::BIGINT AS baseline_pax,
    100e0 * sum(total_pax) / nullif(sum(baseline_pax), 0) AS recovery_pct
FROM (SELECT *, (date_key % 100 + 2) // 3 AS quarter_no FROM ${monthly_with_baseline})
JOIN airport_list USING (airport_id)
WHERE date_key >= 201901 AND total_pax IS NOT NULL AND baseline_pax IS NOT NULL
GROUP BY year, ROLLUP (quarter_no), ROLLUP (province, city)
