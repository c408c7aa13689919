SELECT dataset, ref_date, count(*) AS staged_rows, count(raw_value) AS valued_rows,
    count(DISTINCT file_id) AS file_count
FROM ${stage_source_files}
GROUP BY ALL
