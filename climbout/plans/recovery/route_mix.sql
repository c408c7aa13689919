SELECT if(airport_id IS NULL, 'system', 'airport') AS scope, airport_id, year,
    sum(total_pax)::BIGINT AS total_pax,
    100e0 * sum(domestic_pax) / nullif(sum(total_pax), 0) AS domestic_pct,
    100e0 * sum(transborder_pax) / nullif(sum(total_pax), 0) AS transborder_pct,
    100e0 * sum(intl_pax) / nullif(sum(total_pax), 0) AS intl_pct
FROM ${fact_airport_annual}
GROUP BY year, ROLLUP (airport_id)
