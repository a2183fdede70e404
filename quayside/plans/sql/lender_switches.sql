-- uses: lien_creditors
WITH held AS (
    SELECT dokumentnummer, snapshot_date, list(DISTINCT holder_id) AS now
    FROM lien_creditors
    WHERE dokumentnummer IS NOT NULL AND snapshot_date IS NOT NULL AND holder_id IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(snapshot_date) OVER by_date AS previous_date, lag(now) OVER by_date AS earlier
    FROM held WINDOW by_date AS (PARTITION BY dokumentnummer ORDER BY snapshot_date)
)
SELECT dokumentnummer, snapshot_date, creditor_id, previous_date, if(creditor_id IN now, 'won', 'lost') AS direction
FROM (SELECT *, unnest(list_distinct(now || earlier)) AS creditor_id FROM steps WHERE previous_date IS NOT NULL)
WHERE (creditor_id IN now) != (creditor_id IN earlier)
