WITH months AS ${monthly_with_baseline}
SELECT now.airport_id, now.date_key, count(past.date_key)::INT AS months,
    sum(past.total_pax)::BIGINT AS ytd_pax, sum(past.baseline_pax)::BIGINT AS baseline_pax,
    100e0 * sum(past.total_pax) / nullif(sum(past.baseline_pax), 0) AS recovery_pct
FROM months AS now
LEFT JOIN (FROM months WHERE total_pax IS NOT NULL AND baseline_pax IS NOT NULL) AS past
    ON past.airport_id = now.airport_id AND past.year = now.year AND past.date_key <= now.date_key
WHERE now.date_key >= 202001
GROUP BY ALL
