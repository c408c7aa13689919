SELECT * EXCLUDE (geo, source_rows)
FROM ${pivot_airline_history}
WHERE geo = 'Canada' AND date_key >= 201901
