WITH versions AS (
    SELECT DISTINCT *,
        CASE WHEN NOT withdrawn
                  AND regexp_full_match(trim(raw_value, ' '), '-?[0-9]{1,15}(\.[0-9]{1,6})?')
             THEN TRY_CAST(trim(raw_value, ' ') AS DECIMAL(24, 6)) END AS value_num
    FROM monthly_releases
)
SELECT notice_id, ref_date, geo, unit_id, metric, withdrawn,
    (row_number() OVER cell)::INT AS version_no, released_at AS valid_from,
    lead(released_at) OVER cell AS valid_to, value_num,
    (value_num - lag(value_num) OVER cell)::DECIMAL(24, 6) AS revision
FROM versions
WINDOW cell AS (PARTITION BY ref_date, geo, unit_id, metric ORDER BY released_at, notice_id)
