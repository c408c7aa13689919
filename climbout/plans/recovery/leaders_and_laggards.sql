WITH placed AS (
    SELECT province, airport_id, iata_code, recovery_pct,
        row_number() OVER (PARTITION BY province ORDER BY recovery_pct DESC, airport_id) AS leader,
        row_number() OVER (PARTITION BY province ORDER BY recovery_pct, airport_id) AS laggard
    FROM ${annual_with_baseline} JOIN airport_list USING (airport_id)
    WHERE year = 2024 AND total_pax IS NOT NULL AND baseline_pax > 0
)
SELECT province, side, place::INT AS place, airport_id, iata_code, recovery_pct
FROM placed UNPIVOT (place FOR side IN (leader, laggard))
WHERE place <= 3
