WITH gaps AS (
    SELECT *,
        count(*) FILTER (measure IN ('domestic_pax', 'transborder_pax', 'intl_pax')) OVER fact
            AS sector_gaps,
        count(*) FILTER (measure IN ('total_screened', 'non_pax')) OVER fact AS screened_gaps,
        count(*) FILTER (measure = 'total_pax') OVER fact AS total_gaps
    FROM ${dq_gap_reasons}
    WINDOW fact AS (PARTITION BY airport_id, date_key)
)
SELECT airport_id, date_key, measure
FROM gaps
WHERE reason = 'suppressed' AND 0 IN (sector_gaps, screened_gaps, total_gaps)
    AND CASE WHEN measure = 'total_pax' THEN true
             WHEN measure IN ('total_screened', 'non_pax') THEN screened_gaps = 1
             ELSE sector_gaps = 1 END
