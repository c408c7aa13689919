WITH cells AS (
    SELECT 'fact_airport_annual' AS fact_name, measure, year, amount::DOUBLE AS amount
    FROM ${fact_airport_annual}
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (airport_id, year))))
    UNION ALL
    SELECT 'fact_airport_monthly', measure, date_key // 100, amount
    FROM ${fact_airport_monthly}
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (airport_id, date_key))))
    UNION ALL
    SELECT 'fact_airline_monthly', measure, date_key // 100, amount
    FROM ${fact_airline_monthly}
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (date_key))))
)
SELECT fact_name, measure, year, count(*) AS fact_rows, count(*) - count(amount) AS null_rows,
    floor(1000 * null_rows / fact_rows + 0.5) / 10 AS pct_null
FROM cells
GROUP BY fact_name, measure, year
