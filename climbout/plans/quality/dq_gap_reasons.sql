WITH gaps AS (
    SELECT airport_id, date_key, measure
    FROM ${fact_airport_monthly}
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (airport_id, date_key))))
    WHERE amount IS NULL
)
SELECT airport_id, date_key, measure, count(behind.measure) AS source_rows,
    CASE WHEN source_rows = 0 THEN 'absent' WHEN bool_or(status = 'x') THEN 'suppressed'
         WHEN bool_or(status = '..') THEN 'not_available' ELSE 'unexplained' END AS reason
FROM gaps LEFT JOIN ${listed_monthly_rows} AS behind USING (airport_id, date_key, measure)
GROUP BY airport_id, date_key, measure
