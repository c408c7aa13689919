WITH lines AS (
    SELECT doc_id, source, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS position
    FROM (SELECT *, string_split(text, chr(10)) AS all_lines FROM documents)
), boilerplate AS (
    SELECT line, true AS is_removed FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY line HAVING count(DISTINCT source) >= 10
), cleaned AS (
    SELECT doc_id, count(is_removed) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (is_removed IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (line)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
