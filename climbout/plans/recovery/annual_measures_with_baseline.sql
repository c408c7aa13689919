-- Every annual measure, one per row, beside its 2019 value.
WITH measures AS (
    SELECT * FROM ${fact_airport_annual}
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (airport_id, year))))
)
SELECT now.airport_id, now.year, now.measure, now.amount, base.amount AS baseline
FROM measures AS now LEFT JOIN measures AS base
    ON base.airport_id = now.airport_id AND base.measure = now.measure AND base.year = 2019
