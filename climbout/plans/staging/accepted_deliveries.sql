-- The deliveries whose header names each needed column once, with where those columns are.
WITH headers AS (
    SELECT file_id, dataset, fields,
        ['REF_DATE', 'GEO', label, 'VALUE', 'STATUS', 'SCALAR_FACTOR'] AS wanted
    FROM source_files
    JOIN (VALUES ('annual', 'Air passenger traffic'), ('monthly', 'Screened traffic'),
                 ('airline', 'Operational and financial statistics')) AS labels(dataset, label)
        USING (dataset)
    JOIN ${delivery_lines} USING (file_id)
    WHERE line_no = 1
)
SELECT file_id, dataset, len(fields) AS width,
    [list_position(fields, name) FOR name IN wanted] AS positions
FROM headers
WHERE list_sort([name FOR name IN fields IF list_contains(wanted, name)]) = list_sort(wanted)
