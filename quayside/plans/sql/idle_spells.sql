SELECT
    *, lead(last_landing) OVER (PARTITION BY fartoy_id ORDER BY last_landing) AS next_landing,
    (ifnull(next_landing, (SELECT max(siste_fangstdato) FROM fangstdata)) - last_landing)::int AS gap_days
FROM (SELECT DISTINCT fartoy_id, siste_fangstdato AS last_landing FROM fangstdata)
WHERE fartoy_id IS NOT NULL AND last_landing IS NOT NULL
QUALIFY gap_days > 180
