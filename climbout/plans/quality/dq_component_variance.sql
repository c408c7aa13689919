SELECT * EXCLUDE (passenger_flights),
    domestic_pax + transborder_pax + intl_pax - total_pax AS variance
FROM ${fact_airport_annual}
WHERE variance <> 0
