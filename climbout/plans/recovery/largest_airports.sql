SELECT date_key, (row_number() OVER by_size)::INT AS place, airport_id, iata_code, total_pax,
    100e0 * total_pax / sum(total_pax) OVER whole_month AS share_pct,
    100e0 * sum(total_pax) OVER by_size / sum(total_pax) OVER whole_month AS cumulative_pct
FROM ${fact_airport_monthly} JOIN airport_list USING (airport_id)
WHERE total_pax > 0
WINDOW whole_month AS (PARTITION BY date_key),
    by_size AS (PARTITION BY date_key ORDER BY total_pax DESC, airport_id)
QUALIFY place <= 8
