-- Every non-empty line of every delivery; fields is null if its quoting is broken.
WITH files AS (
    SELECT file_id,
        [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
              IF line <> ''] AS lines
    FROM source_files
), numbered AS (
    SELECT file_id, unnest(lines) || ',' AS line, generate_subscripts(lines, 1) AS line_no
    FROM files
)
SELECT file_id, line_no,
    CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+') THEN
        [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1)]
    END AS fields
FROM numbered
