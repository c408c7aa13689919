WITH missing AS (
    SELECT *
    FROM (SELECT airport_id, geo_name_annual, unnest(range(2019, 2025))::INT AS year
          FROM airport_list)
    ANTI JOIN ${fact_airport_annual} USING (airport_id, year)
)
SELECT missing.airport_id, year, geo_name_annual, count(date_key) AS monthly_rows
FROM missing LEFT JOIN ${fact_airport_monthly} AS monthly
    ON monthly.airport_id = missing.airport_id AND date_key // 100 = year
GROUP BY ALL
