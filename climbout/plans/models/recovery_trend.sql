SELECT airport_id, count(*)::INT AS months, regr_slope(recovery_pct, x) AS slope,
    regr_intercept(recovery_pct, x) AS intercept
FROM (SELECT *, month_no - (2023 * 12 + 1) AS x FROM ${rated_months})
WHERE x >= 0
GROUP BY airport_id
HAVING count(*) >= 12
