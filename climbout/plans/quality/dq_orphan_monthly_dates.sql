SELECT count(*) AS orphan_airport_monthly_dates
FROM ${fact_airport_monthly} ANTI JOIN ${dim_date} USING (date_key)
