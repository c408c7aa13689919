-- The true counts that approx_staging_profile estimates.
SELECT source_name, if(source_name = 'annual', period_key, period_key // 100) AS year,
    count(*) AS row_count, count(DISTINCT geo) AS places,
    count(DISTINCT (geo, unit_id, metric))
        FILTER (geo IS NOT NULL AND unit_id IS NOT NULL AND metric IS NOT NULL) AS series
FROM ${typed_staging}
WHERE period_key IS NOT NULL
GROUP BY source_name, ROLLUP (year)
