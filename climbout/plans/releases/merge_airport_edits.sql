WITH applied AS (
    SELECT * FROM (
        SELECT DISTINCT ON (airport_id) * FROM airport_edits
        ORDER BY airport_id, edited_at DESC, edit_id DESC
    )
    WHERE removed OR (iata_code || city || province || airport_name_full || geo_name_annual
                      || geo_name_monthly) IS NOT NULL
)
SELECT * FROM airport_list ANTI JOIN applied USING (airport_id)
UNION ALL BY NAME
SELECT * EXCLUDE (edited_at, removed) FROM applied WHERE NOT removed
