WITH merged AS ${merge_monthly_releases}, old_fact AS ${fact_airport_monthly},
new_fact AS (WITH stg_monthly AS (FROM merged) FROM ${fact_airport_monthly})
SELECT airport_id, date_key,
    CASE WHEN old_fact.airport_id IS NULL THEN 'inserted'
         WHEN new_fact.airport_id IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
    old_fact.total_pax AS old_total_pax, new_fact.* EXCLUDE (airport_id, date_key)
FROM old_fact FULL JOIN new_fact USING (airport_id, date_key)
WHERE old_fact IS DISTINCT FROM new_fact
