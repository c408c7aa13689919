SELECT source_name, count(is_row) AS row_count,
    count(*) FILTER (status = 'x') AS suppressed_rows,
    count(*) FILTER (status = '..') AS unavailable_rows,
    count(is_row) FILTER (value_num IS NULL AND coalesce(status, '') NOT IN ('x', '..'))
        AS unexplained_rows,
    count(value_num) FILTER (status IN ('x', '..')) AS flagged_number_rows,
    count(is_row) - count(period_key) AS unreadable_period_rows,
    count(is_row) - count(DISTINCT (ref_date, geo, unit_id, metric)) FILTER (is_row) AS surplus_rows
FROM (VALUES ('annual'), ('monthly'), ('airline')) AS sources(source_name)
LEFT JOIN (SELECT *, true AS is_row FROM ${typed_staging}) USING (source_name)
GROUP BY source_name
