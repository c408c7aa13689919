SELECT source_name,
    CASE WHEN NOT accepted THEN 'unlisted_place'
         WHEN period_key IS NULL THEN 'unreadable_period'
         WHEN source_name = 'annual' AND period_key NOT BETWEEN 2019 AND 2024 THEN 'out_of_range'
         WHEN source_name = 'airline' AND period_key < 201901 THEN 'out_of_range'
         WHEN measure IS NULL THEN 'unmapped_metric'
         WHEN value_num IS NULL THEN 'no_number'
         ELSE 'loaded' END AS outcome,
    count(*) AS row_count
FROM ${accepted_staging}
GROUP BY ALL
