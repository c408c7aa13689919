SELECT geo, date_key // 100 AS year,
    100e0 * sum(total_revenue - total_expenses)
        / nullif(sum(total_revenue) FILTER (total_expenses IS NOT NULL), 0) AS margin_pct,
    sum(total_revenue) FILTER (passenger_km IS NOT NULL)
        / nullif(sum(passenger_km) FILTER (total_revenue IS NOT NULL), 0) AS revenue_per_pkm,
    sum(total_expenses) FILTER (available_seat_km IS NOT NULL)
        / nullif(sum(available_seat_km) FILTER (total_expenses IS NOT NULL), 0) AS cost_per_ask,
    sum(fuel_consumed) FILTER (available_seat_km IS NOT NULL)
        / nullif(sum(available_seat_km) FILTER (fuel_consumed IS NOT NULL), 0) AS fuel_per_ask,
    100e0 * sum(passenger_km) FILTER (available_seat_km IS NOT NULL)
        / nullif(sum(available_seat_km) FILTER (passenger_km IS NOT NULL), 0)
        AS weighted_load_factor
FROM ${pivot_airline_history}
WHERE date_key >= 201901
GROUP BY ALL
