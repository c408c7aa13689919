SELECT CASE WHEN baseline_domestic IS NULL THEN 'unknown'
            WHEN 100 * baseline_domestic::HUGEINT > 85 * baseline_pax::HUGEINT THEN 'domestic'
            ELSE 'mixed' END AS profile,
    year, count(*) AS airports, sum(total_pax)::BIGINT AS total_pax,
    sum(baseline_pax)::BIGINT AS baseline_pax,
    100e0 * sum(total_pax) / sum(baseline_pax) AS recovery_pct,
    median(recovery_pct) AS median_recovery_pct
FROM ${annual_with_baseline}
WHERE baseline_pax > 0 AND total_pax IS NOT NULL
GROUP BY ALL
