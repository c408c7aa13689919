SELECT column_name, shared_text, count(*) AS row_count, min(airport_id) AS first_airport_id,
    max(airport_id) AS last_airport_id
FROM airport_list
UNPIVOT (shared_text FOR column_name IN (iata_code, geo_name_annual, geo_name_monthly))
GROUP BY ALL
HAVING count(*) > 1
