WITH chosen AS (
    SELECT view_id, airport_id
    FROM (SELECT DISTINCT view_id, unnest(city_list) AS city FROM report_views)
    JOIN airport_list USING (city)
    UNION ALL
    SELECT view_id, unnest((SELECT list(airport_id) FROM airport_list))
    FROM report_views WHERE coalesce(len(city_list), 0) = 0
), months AS (
    SELECT view_id, date_key, count(*) AS airports, sum(total_pax)::BIGINT AS total_pax
    FROM chosen JOIN ${fact_airport_monthly} USING (airport_id)
    GROUP BY ALL
)
SELECT now.*, base.total_pax AS baseline_pax,
    100e0 * now.total_pax / nullif(base.total_pax, 0) AS recovery_pct
FROM months AS now
JOIN report_views USING (view_id)
LEFT JOIN months AS base
    ON base.view_id = now.view_id AND base.date_key = 201900 + now.date_key % 100
WHERE (coalesce(len(year_list), 0) = 0 OR list_contains(year_list, now.date_key // 100))
    AND NOT (exclude_pandemic IS TRUE AND now.date_key // 100 = 2020)
