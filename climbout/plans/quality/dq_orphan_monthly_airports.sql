SELECT count(*) AS orphan_airport_monthly_rows
FROM ${fact_airport_monthly} ANTI JOIN airport_list USING (airport_id)
