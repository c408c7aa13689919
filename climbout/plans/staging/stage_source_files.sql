SELECT file_id, dataset,
    nullif(fields[positions[1]], '') AS ref_date,
    nullif(fields[positions[2]], '') AS geo,
    nullif(fields[positions[3]], '') AS metric,
    nullif(fields[positions[4]], '') AS raw_value,
    nullif(fields[positions[5]], '') AS status,
    nullif(fields[positions[6]], '') AS scalar_factor
FROM ${accepted_deliveries} JOIN ${delivery_lines} USING (file_id)
WHERE line_no > 1 AND len(fields) = width
