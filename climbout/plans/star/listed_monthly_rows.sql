-- The monthly staging rows behind each airport and month.
SELECT airport_id, period_key AS date_key, measure, value_num, status
FROM ${typed_staging} JOIN airport_list ON geo = geo_name_monthly
WHERE source_name = 'monthly' AND period_key IS NOT NULL
