SELECT source_name, ref_date, geo, unit_id, metric,
    count(*) AS row_count, count(DISTINCT [raw_value]) AS distinct_values
FROM ${typed_staging}
GROUP BY ALL
HAVING count(*) > 1
