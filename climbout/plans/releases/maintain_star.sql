WITH edited AS ${merge_airport_edits}, merged AS ${merge_monthly_releases},
versions AS (
    SELECT false AS is_final, * FROM ${fact_rows_by_airport}
    UNION ALL
    (WITH airport_list AS (FROM edited), stg_monthly AS (FROM merged) SELECT true, * FROM ${fact_rows_by_airport})
), compared AS (
    SELECT fact_name, airport_id, year, period, bool_or(NOT is_final) AS was_there, bool_or(is_final) AS is_there,
        count(DISTINCT content) > 1 AS differs, max(passengers) FILTER (is_final) AS passengers
    FROM versions
    GROUP BY ALL
)
SELECT fact_name, airport_id, year, count(*) FILTER (NOT was_there) AS inserted_rows,
    count(*) FILTER (NOT is_there) AS deleted_rows, count(*) FILTER (differs) AS updated_rows,
    count(*) FILTER (is_there) AS row_count, count(*) FILTER (is_there) AS unique_ids,
    sum(passengers)::BIGINT AS control_total
FROM compared
GROUP BY ALL
