WITH edited AS (SELECT * EXCLUDE (edit_id) FROM ${merge_airport_edits}),
annual AS (WITH airport_list AS (FROM edited) SELECT row_number() OVER () AS fact_id, * FROM ${fact_airport_annual}),
monthly AS (WITH airport_list AS (FROM edited) SELECT row_number() OVER () AS fact_id, * FROM ${fact_airport_monthly}),
airline AS (SELECT row_number() OVER () AS fact_id, * FROM ${fact_airline_monthly}),
profiles AS (
    SELECT 'dim_airport' AS table_name, count(*) AS row_count, {'type': typeof(min(COLUMNS(*))),
        'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*))} AS "\0" FROM edited
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS row_count, {'type': typeof(min(COLUMNS(*))),
        'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*))} AS "\0" FROM ${dim_date}
    UNION ALL BY NAME
    SELECT 'fact_airport_annual' AS table_name, count(*) AS row_count, {'type': typeof(min(COLUMNS(*))),
        'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*))} AS "\0" FROM annual
    UNION ALL BY NAME
    SELECT 'fact_airport_monthly' AS table_name, count(*) AS row_count, {'type': typeof(min(COLUMNS(*))),
        'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*))} AS "\0" FROM monthly
    UNION ALL BY NAME
    SELECT 'fact_airline_monthly' AS table_name, count(*) AS row_count, {'type': typeof(min(COLUMNS(*))),
        'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*))} AS "\0" FROM airline
)
SELECT table_name, column_name, replace(replace(profile.type, 'VARCHAR', 'STRING'), 'INTEGER', 'INT') AS data_type,
    row_count, row_count - profile.filled AS null_rows, profile.different AS distinct_values
FROM profiles UNPIVOT (profile FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
