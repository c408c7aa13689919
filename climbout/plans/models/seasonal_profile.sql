WITH series AS (FROM ${monthly_with_baseline} WHERE total_pax IS NOT NULL), trends AS (
    SELECT airport_id, now.date_key, now.total_pax,
        sum(near.total_pax * if(abs(near.month_no - now.month_no) = 6, 1, 2)) / 24 AS trend
    FROM series AS now JOIN series AS near USING (airport_id)
    WHERE now.date_key >= 202301 AND abs(near.month_no - now.month_no) <= 6
    GROUP BY ALL
    HAVING count(*) = 13
)
SELECT airport_id, date_key % 100 AS month_num, count(*)::INT AS ratios,
    avg(total_pax / trend) AS seasonal_index
FROM trends
WHERE trend > 0
GROUP BY ALL
