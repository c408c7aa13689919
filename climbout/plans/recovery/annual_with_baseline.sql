-- The annual fact beside each airport's 2019 figures.
WITH annual AS ${fact_airport_annual}
SELECT now.*, base.total_pax AS baseline_pax, base.domestic_pax AS baseline_domestic,
    100e0 * now.total_pax / nullif(base.total_pax, 0) AS recovery_pct
FROM annual AS now LEFT JOIN annual AS base ON base.airport_id = now.airport_id AND base.year = 2019
