-- The monthly fact beside the airport's total in the same month of 2019 and of the year before.
WITH monthly AS ${fact_airport_monthly}
SELECT now.*, now.date_key // 100 AS year,
    now.date_key // 100 * 12 + now.date_key % 100 AS month_no,
    base.total_pax AS baseline_pax, earlier.total_pax AS prior_pax,
    100e0 * now.total_pax / nullif(base.total_pax, 0) AS recovery_pct
FROM monthly AS now
LEFT JOIN monthly AS base
    ON base.airport_id = now.airport_id AND base.date_key = 201900 + now.date_key % 100
LEFT JOIN monthly AS earlier
    ON earlier.airport_id = now.airport_id AND earlier.date_key = now.date_key - 100
