WITH recovered AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY airport_id ORDER BY date_key) AS run
    FROM ${rated_months} WHERE total_pax >= baseline_pax
)
SELECT airport_id, min(date_key) AS start_key, max(date_key) AS end_key, count(*)::INT AS months,
    sum(total_pax - baseline_pax)::BIGINT AS surplus_pax,
    end_key = (SELECT max(date_key) FROM ${dim_date}) AS is_current
FROM recovered
GROUP BY airport_id, run
