SELECT source_name, period_key, geo, unit_id, metric, value_num,
    CASE WHEN value_num IS NOT NULL THEN NULL
         WHEN status = 'x' THEN 'suppressed'
         WHEN status = '..' THEN 'not_available'
         WHEN raw_value IS NULL OR trim(raw_value, ' ') = '' THEN 'blank'
         ELSE 'not_a_number' END AS gap_reason
FROM ${typed_staging}
