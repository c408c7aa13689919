SELECT source_name, geo, count(*) AS row_count, min(period_key) AS first_period,
    max(period_key) AS last_period,
    if(source_name = 'annual', geo IN (SELECT geo_name_monthly FROM airport_list),
       geo IN (SELECT geo_name_annual FROM airport_list)) AS in_other_column
FROM ${accepted_staging}
WHERE source_name <> 'airline' AND geo IS NOT NULL AND NOT accepted
GROUP BY source_name, geo
