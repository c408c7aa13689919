-- The rows of all three staging tables with their period key, number and fact column.
WITH stacked AS (
    SELECT 'annual' AS source_name, * FROM stg_annual
    UNION ALL BY NAME SELECT 'monthly' AS source_name, * FROM stg_monthly
    UNION ALL BY NAME SELECT 'airline' AS source_name, * FROM stg_airline
), cut AS (
    SELECT *,
        list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun',
                       'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], ref_date[1:3]) AS mm,
        CASE WHEN regexp_full_match(ref_date, '[A-Za-z]{3}-[0-9]{2}')
             THEN TRY_CAST(ref_date[5:6] AS INT) END AS yy
    FROM stacked
)
SELECT source_name, ref_date, geo, unit_id, metric, raw_value, status, scalar_factor, measure,
    CAST(CASE WHEN source_name = 'annual'
              THEN CASE WHEN regexp_full_match(ref_date, '[0-9]{4}')
                        THEN TRY_CAST(ref_date AS INT) END
              WHEN source_name = 'airline' AND yy >= 50 THEN (1900 + yy) * 100 + mm
              ELSE (2000 + yy) * 100 + mm END AS INT) AS period_key,
    CASE WHEN regexp_full_match(trim(raw_value, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?')
         THEN TRY_CAST(trim(raw_value, ' ') AS DECIMAL(24, 6)) END AS value_num
FROM cut LEFT JOIN ${mapped_metrics} USING (source_name, metric)
