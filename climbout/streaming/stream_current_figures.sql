SELECT ref_date, geo, unit_id, metric, notice_id, released_at, raw_value, status,
    count(*) OVER cell AS notices
FROM (SELECT DISTINCT * FROM monthly_releases)
WINDOW cell AS (PARTITION BY ref_date, geo, unit_id, metric)
QUALIFY NOT withdrawn AND row_number() OVER (cell ORDER BY released_at DESC, notice_id DESC) = 1
