SELECT fact_name, year, count(*) AS row_count, count(*) AS distinct_ids,
    sum(passengers)::BIGINT AS control_total
FROM ${all_fact_rows}
GROUP BY ALL
