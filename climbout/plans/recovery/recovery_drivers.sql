WITH annual AS ${fact_airport_annual}, gains AS (
    SELECT airport_id, now.domestic_pax - low.domestic_pax AS domestic,
        now.transborder_pax - low.transborder_pax AS transborder,
        now.intl_pax - low.intl_pax AS intl,
        domestic + transborder + intl AS rebound_pax,
        greatest(domestic, transborder, intl) AS driver_pax
    FROM annual AS now JOIN annual AS low USING (airport_id)
    WHERE now.year = 2024 AND low.year = 2020
)
SELECT airport_id, rebound_pax,
    CASE driver_pax WHEN domestic THEN 'domestic' WHEN transborder THEN 'transborder'
         ELSE 'intl' END AS driver_sector,
    driver_pax, 100e0 * driver_pax / nullif(rebound_pax, 0) AS driver_share_pct,
    100e0 * rebound_pax / nullif(sum(rebound_pax) OVER (), 0) AS system_share_pct
FROM gains
WHERE rebound_pax IS NOT NULL
