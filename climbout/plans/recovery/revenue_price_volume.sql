WITH history AS (
    FROM ${pivot_airline_history} WHERE passengers IS NOT NULL AND total_revenue IS NOT NULL
), years AS (
    SELECT now.geo, now.date_key // 100 AS year, count(*)::INT AS months,
        sum(now.total_revenue)::BIGINT AS revenue, sum(now.passengers)::BIGINT AS passengers,
        sum(base.total_revenue)::BIGINT AS baseline_revenue,
        sum(base.passengers)::BIGINT AS baseline_passengers
    FROM history AS now JOIN history AS base
        ON base.geo = now.geo AND base.date_key = 201900 + now.date_key % 100
    WHERE now.date_key >= 202001
    GROUP BY ALL
)
SELECT *,
    (passengers - baseline_passengers)::HUGEINT * baseline_revenue / nullif(baseline_passengers, 0)
        AS volume_effect,
    revenue - baseline_revenue - volume_effect AS price_effect
FROM years
