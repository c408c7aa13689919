SELECT airport_id, iata_code, city, province, airport_name_full, geo_name_annual, geo_name_monthly
FROM airport_list
