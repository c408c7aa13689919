SELECT count(*) AS orphan_airline_monthly_dates
FROM ${fact_airline_monthly} ANTI JOIN ${dim_date} USING (date_key)
