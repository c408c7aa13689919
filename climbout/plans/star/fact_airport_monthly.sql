SELECT airport_id, date_key,
    trunc(sum(value_num) FILTER (measure = 'total_screened'))::BIGINT AS total_screened,
    trunc(sum(value_num) FILTER (measure = 'total_pax'))::BIGINT AS total_pax,
    trunc(sum(value_num) FILTER (measure = 'domestic_pax'))::BIGINT AS domestic_pax,
    trunc(sum(value_num) FILTER (measure = 'transborder_pax'))::BIGINT AS transborder_pax,
    trunc(sum(value_num) FILTER (measure = 'intl_pax'))::BIGINT AS intl_pax,
    trunc(sum(value_num) FILTER (measure = 'non_pax'))::BIGINT AS non_pax
FROM ${listed_monthly_rows}
GROUP BY ALL
