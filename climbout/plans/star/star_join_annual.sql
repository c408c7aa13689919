SELECT airport_id, year, iata_code, city, province, count(date_key)::INT AS calendar_months,
    is_baseline, is_pandemic, total_pax, passenger_flights
FROM ${fact_airport_annual}
JOIN airport_list USING (airport_id)
LEFT JOIN ${dim_date} USING (year)
GROUP BY ALL
