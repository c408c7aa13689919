WITH records AS (SELECT *, NULL::BIGINT AS unit_id FROM ${stage_source_files}),
stg_annual AS (FROM records WHERE dataset = 'annual'),
stg_monthly AS (FROM records WHERE dataset = 'monthly'),
stg_airline AS (FROM records WHERE dataset = 'airline'),
years AS (
    SELECT fact_name, year, count(*) AS fact_rows, sum(amount)::BIGINT AS amount
    FROM ${all_fact_rows}
    GROUP BY ALL
)
SELECT now.*, base.amount AS baseline, 100e0 * now.amount / nullif(base.amount, 0) AS recovery_pct
FROM years AS now LEFT JOIN years AS base ON base.fact_name = now.fact_name AND base.year = 2019
