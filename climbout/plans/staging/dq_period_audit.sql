WITH texts AS (
    SELECT source_name, ref_date, period_key % 10000 AS yymm, count(*) AS row_count
    FROM ${typed_staging}
    WHERE source_name <> 'annual'
    GROUP BY ALL
)
SELECT source_name, ref_date, 200000 + yymm AS plain_key,
    if(yymm >= 5000, 190000, 200000) + yymm AS windowed_key,
    CASE WHEN yymm IS NULL THEN 'unparseable' WHEN yymm >= 5000 THEN 'previous_century'
         ELSE 'ok' END AS outcome,
    row_count
FROM texts
