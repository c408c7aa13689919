-- All staging rows, with whether their source's load accepts their place.
SELECT *,
    coalesce(CASE source_name
        WHEN 'annual' THEN geo IN (SELECT geo_name_annual FROM airport_list)
        WHEN 'monthly' THEN geo IN (SELECT geo_name_monthly FROM airport_list)
        ELSE geo = 'Canada' END, false) AS accepted
FROM ${typed_staging}
