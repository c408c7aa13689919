WITH known AS (FROM ${monthly_with_baseline} WHERE total_pax IS NOT NULL), gaps AS (
    SELECT airport_id, date_key, date_key // 100 * 12 + date_key % 100 AS month_no
    FROM ${dq_gap_reasons}
    WHERE measure = 'total_pax' AND reason = 'not_available'
)
SELECT gaps.airport_id, gaps.date_key, earlier.date_key AS before_key, later.date_key AS after_key,
    earlier.total_pax + (later.total_pax - earlier.total_pax)::DOUBLE
        * (gaps.month_no - earlier.month_no) / (later.month_no - earlier.month_no) AS estimated_pax
FROM gaps
ASOF LEFT JOIN known AS earlier
    ON earlier.airport_id = gaps.airport_id AND earlier.date_key < gaps.date_key
ASOF LEFT JOIN known AS later
    ON later.airport_id = gaps.airport_id AND later.date_key > gaps.date_key
