-- uses: snapshot_steps, current_register
SELECT
    past.orgnr, year(siste_fangstdato)::int AS year, count(*) AS n_lines, count(DISTINCT fartoy_id) AS n_vessels,
    sum(ifnull(rundvekt, 0)) / 1000 AS tonnes,
    ifnull(sum(rundvekt) FILTER (past.orgnr IS NOT NULL AND past.orgnr IS DISTINCT FROM today.orgnr), 0) / 1000
        AS since_transferred_tonnes
FROM (FROM fangstdata WHERE siste_fangstdato IS NOT NULL)
ASOF LEFT JOIN snapshot_steps step ON siste_fangstdato >= step.snapshot_date
LEFT JOIN fartoy past ON past.snapshot_date = step.snapshot_date AND past.vessel_id::text = fartoy_id
LEFT JOIN current_register today ON today.vessel_id = past.vessel_id
GROUP BY ALL
