SELECT geo, date_key, load_factor, 100e0 * passenger_km / available_seat_km AS implied_load_factor
FROM ${pivot_airline_history}
WHERE available_seat_km > 0
    AND abs(load_factor::DECIMAL(38, 6) * available_seat_km - 100 * passenger_km::HUGEINT)
        > available_seat_km
