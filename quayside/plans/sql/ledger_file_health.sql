WITH files AS (SELECT file_date AS day, count(*) AS size FROM ledger GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS file_date FROM files)
SELECT
    *,
    CASE
        WHEN n_rows = 0 THEN 'missing'
        WHEN n_rows < usual_rows / 2 THEN 'small'
        WHEN n_rows > usual_rows * 2 THEN 'large'
        ELSE 'ok'
    END AS status
FROM (
    SELECT
        file_date, ifnull(size, 0) AS n_rows,
        (SELECT median(size) FROM files WHERE file_date - day IN (7, 14, 21, 28)) AS usual_rows
    FROM days LEFT JOIN files ON day = file_date
)
