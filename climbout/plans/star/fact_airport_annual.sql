SELECT airport_id, period_key AS year,
    sum(trunc(value_num)) FILTER (measure = 'domestic_pax')::BIGINT AS domestic_pax,
    sum(trunc(value_num)) FILTER (measure = 'transborder_pax')::BIGINT AS transborder_pax,
    sum(trunc(value_num)) FILTER (measure = 'intl_pax')::BIGINT AS intl_pax,
    sum(trunc(value_num)) FILTER (measure = 'total_pax')::BIGINT AS total_pax,
    sum(trunc(value_num)) FILTER (measure = 'passenger_flights')::BIGINT AS passenger_flights
FROM ${typed_staging} JOIN airport_list ON geo = geo_name_annual
WHERE source_name = 'annual' AND period_key BETWEEN 2019 AND 2024
GROUP BY ALL
