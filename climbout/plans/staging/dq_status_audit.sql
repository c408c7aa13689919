SELECT status, count(*) AS row_count FROM stg_annual GROUP BY status HAVING count(status) > 0
