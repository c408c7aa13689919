WITH windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM ${document_words}
), judged AS (
    SELECT *, position + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_copied
    FROM windows
), covered AS (
    SELECT *, bool_or(is_copied) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
