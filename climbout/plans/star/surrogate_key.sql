SELECT row_number() OVER (ORDER BY airport_id, date_key) AS fact_id, airport_id, date_key, total_pax
FROM ${fact_airport_monthly}
