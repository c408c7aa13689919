SELECT released_at::DATE AS release_day, count(*) AS notices,
    count(*) FILTER (withdrawn) AS withdrawn_notices,
    count(*) FILTER (status = 'x') AS suppressed_notices,
    count(*) FILTER (status = '..') AS unavailable_notices,
    count(*) FILTER (regexp_full_match(
        ref_date, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2}') IS NOT TRUE)
        AS unreadable_notices,
    count(*) FILTER (received_at > released_at + INTERVAL 1 HOUR) AS late_notices
FROM (SELECT DISTINCT * FROM monthly_releases)
GROUP BY ALL
