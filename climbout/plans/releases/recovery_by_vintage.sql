WITH dated AS (
    SELECT *, coalesce(year(released_at) * 100 + month(released_at), 0)::INT AS since
    FROM (FROM stg_monthly UNION ALL BY NAME SELECT DISTINCT * FROM monthly_releases)
), in_force AS (
    SELECT *
    FROM (SELECT *, unnest((SELECT list(DISTINCT since) FROM dated WHERE since > 0)) AS vintage_key
          FROM dated)
    WHERE since <= vintage_key
    QUALIFY withdrawn IS NOT TRUE AND 1 = rank() OVER (
        PARTITION BY vintage_key, ref_date, geo, unit_id, metric
        ORDER BY released_at DESC NULLS LAST, notice_id DESC
    )
), facts AS (
    -- The unit is no longer needed, so its column carries the vintage through the typing.
    WITH stg_monthly AS (SELECT * REPLACE (vintage_key AS unit_id) FROM in_force)
    SELECT unit_id::INT AS vintage_key, airport_id, period_key AS date_key,
        trunc(sum(value_num) FILTER (measure = 'total_pax')) AS total_pax
    FROM ${typed_staging} JOIN airport_list ON geo = geo_name_monthly
    WHERE source_name = 'monthly' AND period_key >= 201901
    GROUP BY ALL
), months AS (
    SELECT vintage_key, date_key, sum(total_pax)::BIGINT AS total_pax FROM facts GROUP BY ALL
)
SELECT now.*, base.total_pax AS baseline_pax,
    100e0 * now.total_pax / nullif(base.total_pax, 0) AS recovery_pct
FROM months AS now LEFT JOIN months AS base
    ON base.vintage_key = now.vintage_key AND base.date_key = 201900 + now.date_key % 100
