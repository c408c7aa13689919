SELECT geo, period_key AS date_key, count(*) AS source_rows,
    trunc(sum(value_num) FILTER (measure = 'passengers'))::BIGINT AS passengers,
    sum(value_num) FILTER (measure = 'load_factor')::DOUBLE AS load_factor,
    trunc(sum(value_num) FILTER (measure = 'available_seat_km'))::BIGINT AS available_seat_km,
    trunc(sum(value_num) FILTER (measure = 'passenger_km'))::BIGINT AS passenger_km,
    trunc(sum(value_num) FILTER (measure = 'hours_flown'))::BIGINT AS hours_flown,
    trunc(sum(value_num) FILTER (measure = 'fuel_consumed'))::BIGINT AS fuel_consumed,
    trunc(sum(value_num) FILTER (measure = 'total_revenue'))::BIGINT AS total_revenue,
    trunc(sum(value_num) FILTER (measure = 'total_expenses'))::BIGINT AS total_expenses
FROM ${typed_staging}
WHERE source_name = 'airline' AND geo IS NOT NULL AND period_key IS NOT NULL
GROUP BY ALL
