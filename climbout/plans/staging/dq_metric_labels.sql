SELECT source_name, metric, scalar_factor, measure, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY source_name, metric) AS factor_share_pct
FROM ${typed_staging}
GROUP BY source_name, metric, scalar_factor, measure
