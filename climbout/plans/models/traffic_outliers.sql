WITH series AS (FROM ${monthly_with_baseline} WHERE total_pax IS NOT NULL), tested AS (
    SELECT airport_id, now.date_key, now.total_pax, median(near.total_pax) AS neighbour_median
    FROM series AS now JOIN series AS near USING (airport_id)
    WHERE now.year <> 2020 AND abs(near.month_no - now.month_no) BETWEEN 1 AND 3
    GROUP BY ALL
    HAVING count(*) >= 4
)
SELECT *, if(total_pax > neighbour_median, 'high', 'low') AS direction
FROM tested
WHERE neighbour_median > 0
    AND (total_pax > 3 * neighbour_median OR 3 * total_pax < neighbour_median)
