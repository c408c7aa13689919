WITH months AS (
    SELECT province, date_key, count(*) AS airports, sum(total_pax)::BIGINT AS total_pax
    FROM ${fact_airport_monthly} JOIN airport_list USING (airport_id)
    GROUP BY ALL
)
SELECT now.*, base.total_pax AS baseline_pax,
    100e0 * now.total_pax / nullif(base.total_pax, 0) AS recovery_pct
FROM months AS now LEFT JOIN months AS base
    ON base.province = now.province AND base.date_key = 201900 + now.date_key % 100
