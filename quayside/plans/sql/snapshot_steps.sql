SELECT
    snapshot_date, row_number() OVER by_date AS snapshot_no,
    lag(snapshot_date) OVER by_date AS previous_date, lead(snapshot_date) OVER by_date AS next_date
FROM (SELECT DISTINCT snapshot_date FROM fartoy)
WINDOW by_date AS (ORDER BY snapshot_date)
