WITH reported AS (FROM ${annual_with_baseline} WHERE total_pax IS NOT NULL), silent AS (
    SELECT year, count(*) AS airports, sum(total_pax) AS pax
    FROM (SELECT airport_id, total_pax, unnest((SELECT list(DISTINCT year) FROM reported)) AS year
          FROM (FROM reported WHERE year = 2019))
    ANTI JOIN reported USING (airport_id, year)
    GROUP BY year
), baseline AS (
    SELECT coalesce(sum(total_pax), 0)::BIGINT FROM reported WHERE year = 2019
)
SELECT year, count(baseline_pax) AS steady_airports,
    count(*) FILTER (baseline_pax IS NULL) AS new_airports,
    coalesce(silent.airports, 0) AS silent_airports,
    (FROM baseline) AS baseline_pax,
    coalesce(sum(total_pax - reported.baseline_pax), 0)::BIGINT AS change_pax,
    coalesce(sum(total_pax) FILTER (reported.baseline_pax IS NULL), 0)::BIGINT AS new_pax,
    coalesce(silent.pax, 0)::BIGINT AS silent_pax,
    sum(total_pax)::BIGINT AS total_pax,
    100e0 * sum(total_pax) / nullif((FROM baseline), 0) AS recovery_pct,
    100e0 * sum(total_pax) FILTER (reported.baseline_pax IS NOT NULL)
        / nullif(sum(reported.baseline_pax), 0) AS like_for_like_pct
FROM reported LEFT JOIN silent USING (year)
GROUP BY year, silent.airports, silent.pax
