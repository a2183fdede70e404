SELECT file_date, count(*) AS n_rows FROM nsr GROUP BY ALL ORDER BY n_rows DESC, file_date LIMIT 5
