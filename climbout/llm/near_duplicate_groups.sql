WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') OVER (
            PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM ${document_words}
    QUALIFY position <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL)
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
