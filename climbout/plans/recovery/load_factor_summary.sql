WITH airline AS ${fact_airline_monthly}
SELECT date_key // 100 AS year, count(load_factor)::INT AS months, avg(load_factor) AS avg_lf,
    min(load_factor) AS min_lf, max(load_factor) AS max_lf,
    (SELECT avg(load_factor) FROM airline WHERE date_key // 100 = 2019) AS baseline_lf
FROM airline
GROUP BY year
