SELECT * FROM (
    SELECT 'airport_list' AS table_name, 'airport_id' AS column_name, airport_id AS key_value,
        count(*) AS row_count, count(DISTINCT entry) AS distinct_rows
    FROM airport_list AS entry GROUP BY ALL
    UNION ALL
    SELECT 'airport_edits', 'edit_id', edit_id, count(*), count(DISTINCT entry)
    FROM airport_edits AS entry GROUP BY ALL
    UNION ALL
    SELECT 'monthly_releases', 'notice_id', notice_id, count(*), count(DISTINCT entry)
    FROM monthly_releases AS entry GROUP BY ALL
    UNION ALL
    SELECT 'report_views', 'view_id', view_id, count(*), count(DISTINCT entry)
    FROM report_views AS entry GROUP BY ALL
)
WHERE row_count > 1
