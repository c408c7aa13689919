WITH wanted AS (
    SELECT source_name, unnest(['ref_date', 'geo', 'metric', 'period_key']) AS column_name
    FROM (VALUES ('annual'), ('monthly'), ('airline')) AS sources(source_name)
), nulls_found AS (
    SELECT source_name, column_name, accepted
    FROM (SELECT * REPLACE (period_key::VARCHAR AS period_key) FROM ${accepted_staging})
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (ref_date, geo, metric, period_key))
    WHERE content IS NULL
)
SELECT source_name, column_name, count(accepted) AS null_rows,
    count(*) FILTER (accepted) AS accepted_null_rows
FROM wanted LEFT JOIN nulls_found USING (source_name, column_name)
GROUP BY ALL
