WITH rated AS ${rated_months}, troughs AS (
    SELECT DISTINCT ON (airport_id) airport_id, date_key AS trough_key, recovery_pct AS trough_pct,
        month_no AS trough_no
    FROM rated WHERE year = 2020 ORDER BY airport_id, recovery_pct, date_key
), comebacks AS (
    SELECT airport_id, min(date_key) AS comeback_key, min(month_no - trough_no) AS months_to_comeback
    FROM rated JOIN troughs USING (airport_id)
    WHERE date_key > trough_key AND total_pax >= baseline_pax
    GROUP BY ALL
)
SELECT airport_id, trough_key, trough_pct, comeback_key, months_to_comeback,
    sum(baseline_pax - total_pax)::BIGINT AS lost_pax
FROM troughs LEFT JOIN comebacks USING (airport_id) JOIN rated USING (airport_id)
WHERE comeback_key IS NULL OR date_key < comeback_key
GROUP BY ALL
