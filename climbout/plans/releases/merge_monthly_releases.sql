SELECT ref_date, geo, unit_id, metric, raw_value, status, scalar_factor, notice_id
FROM (FROM stg_monthly UNION ALL BY NAME SELECT DISTINCT * FROM monthly_releases)
QUALIFY withdrawn IS NOT TRUE AND 1 = rank() OVER (
    PARTITION BY ref_date, geo, unit_id, metric ORDER BY released_at DESC NULLS LAST, notice_id DESC
)
