SELECT airport_id, count(*)::INT AS months, sum(is_pandemic)::INT AS pandemic_months,
    avg(total_pax) AS avg_pax, avg(total_pax) FILTER (is_pandemic = 1) AS avg_pax_pandemic,
    avg(total_pax) FILTER (is_pandemic = 0) AS avg_pax_other
FROM ${fact_airport_monthly} JOIN ${dim_date} USING (date_key)
WHERE total_pax IS NOT NULL
GROUP BY airport_id
