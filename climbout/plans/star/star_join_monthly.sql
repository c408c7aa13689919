SELECT airport_id, date_key, iata_code, city, province, year, month_name, quarter, is_baseline,
    is_pandemic, total_screened, total_pax, domestic_pax, transborder_pax, intl_pax, non_pax
FROM ${fact_airport_monthly}
JOIN airport_list USING (airport_id)
LEFT JOIN ${dim_date} USING (date_key)
