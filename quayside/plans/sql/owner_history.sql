-- uses: snapshot_steps
WITH runs AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY vessel_id, orgnr ORDER BY snapshot_date) AS run
    FROM fartoy JOIN snapshot_steps USING (snapshot_date)
)
SELECT
    vessel_id, orgnr, min(snapshot_date) AS valid_from,
    if(count(next_date) = count(*), max(next_date), NULL) AS valid_to, count(*) AS n_snapshots
FROM runs
GROUP BY vessel_id, orgnr, run
