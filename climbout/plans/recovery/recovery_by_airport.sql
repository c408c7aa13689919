SELECT airport_id, year, iata_code, total_pax, baseline_pax, recovery_pct,
    recovery_pct - 100 AS gap_pct, recovery_pct >= 100 AS is_recovered
FROM ${annual_with_baseline} JOIN airport_list USING (airport_id)
