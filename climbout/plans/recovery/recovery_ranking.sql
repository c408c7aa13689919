WITH ranked AS (
    SELECT airport_id, year, iata_code, recovery_pct,
        rank() OVER (PARTITION BY year ORDER BY recovery_pct DESC) AS recovery_rank
    FROM ${recovery_by_airport}
    WHERE year >= 2020 AND recovery_pct IS NOT NULL
)
SELECT now.*, earlier.recovery_rank AS prior_rank
FROM ranked AS now LEFT JOIN ranked AS earlier
    ON earlier.airport_id = now.airport_id AND earlier.year = now.year - 1
