WITH measures AS (
    SELECT * FROM (SELECT * EXCLUDE (load_factor) FROM ${fact_airline_monthly})
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (date_key))))
)
SELECT now.date_key // 100 AS year, now.measure, count(now.figure - base.figure)::INT AS months,
    sum(now.figure) FILTER (base.figure IS NOT NULL)::BIGINT AS amount,
    sum(base.figure) FILTER (now.figure IS NOT NULL)::BIGINT AS baseline,
    100e0 * amount / nullif(baseline, 0) AS recovery_pct
FROM measures AS now LEFT JOIN measures AS base
    ON base.measure = now.measure AND base.date_key = 201900 + now.date_key % 100
GROUP BY 1, 2
