WITH counts AS (
    SELECT file_id,
        count(*) FILTER (line_no > 1 AND len(fields) = width) AS staged,
        count(*) FILTER (len(fields) IS DISTINCT FROM width) AS rejected
    FROM ${accepted_deliveries} JOIN ${delivery_lines} USING (file_id)
    GROUP BY file_id
)
SELECT file_id, staged IS NOT NULL AS accepted,
    coalesce(staged, 0) AS staged_rows, coalesce(rejected, 0) AS rejected_lines,
    CASE WHEN staged IS NOT NULL
         THEN nullif(min(file_id) OVER (PARTITION BY dataset, csv_text), file_id) END AS copy_of
FROM source_files LEFT JOIN counts USING (file_id)
