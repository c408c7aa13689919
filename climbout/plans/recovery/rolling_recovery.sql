WITH series AS ${monthly_with_baseline}, sums AS (
    SELECT airport_id, now.date_key, count(past.total_pax)::INT AS months,
        CASE WHEN months = 12 THEN sum(past.total_pax)::BIGINT END AS rolling_pax
    FROM series AS now JOIN series AS past USING (airport_id)
    WHERE now.date_key >= 201912 AND now.month_no - past.month_no BETWEEN 0 AND 11
    GROUP BY airport_id, now.date_key
), baselines AS (
    SELECT airport_id, sum(total_pax)::BIGINT AS baseline_pax
    FROM series WHERE year = 2019 GROUP BY ALL HAVING count(total_pax) = 12
)
SELECT *, 100e0 * rolling_pax / nullif(baseline_pax, 0) AS recovery_pct
FROM sums LEFT JOIN baselines USING (airport_id)
