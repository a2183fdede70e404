SELECT
    * EXCLUDE (snapshot_date),
    min(snapshot_date) OVER (PARTITION BY vessel_id) AS first_seen,
    snapshot_date AS last_seen,
    snapshot_date = max(snapshot_date) OVER () AS is_active
FROM fartoy
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY vessel_id)
