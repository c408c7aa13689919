WITH screened AS (
    SELECT airport_id, year, count(total_pax + baseline_pax) AS paired,
        100e0 * sum(total_pax) FILTER (baseline_pax IS NOT NULL)
            / nullif(sum(baseline_pax) FILTER (total_pax IS NOT NULL), 0) AS screened_recovery_pct
    FROM ${monthly_with_baseline}
    GROUP BY ALL
)
SELECT airport_id, year, recovery_pct AS annual_recovery_pct, coalesce(paired, 0)::INT AS months,
    screened_recovery_pct, screened_recovery_pct - recovery_pct AS gap_points
FROM ${annual_with_baseline} FULL JOIN screened USING (airport_id, year)
WHERE year BETWEEN 2020 AND 2024
