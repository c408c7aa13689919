SELECT fact_name, period AS date_key, if(period < 201901, 'before', 'after') AS side,
    count(*) AS orphan_rows, sum(passengers)::BIGINT AS passengers
FROM ${all_fact_rows}
WHERE fact_name <> 'fact_airport_annual' AND period NOT IN (SELECT date_key FROM ${dim_date})
GROUP BY ALL
