SELECT airport_id, year, total_pax FROM ${fact_airport_annual} WHERE total_pax <= 0
