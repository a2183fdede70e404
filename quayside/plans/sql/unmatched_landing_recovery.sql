-- uses: current_register
WITH lost AS (
    SELECT fartoy_id, radiokallesignal_seddel AS callsign, count(*) AS n_lines
    FROM fangstdata ANTI JOIN current_register ON radio_call_sign = radiokallesignal_seddel
    GROUP BY ALL
),
signs AS (
    SELECT DISTINCT
        today.vessel_id, today.orgnr, if(fartoy.snapshot_date = today.snapshot_date, 2, 3) AS rule,
        upper(regexp_replace(fartoy.radio_call_sign, '[^0-9A-Za-z]', '', 'g')) AS clean
    FROM fartoy JOIN current_register today USING (vessel_id)
),
offers AS (
    SELECT lost.*, 1 AS rule, vessel_id, orgnr FROM lost JOIN current_register ON vessel_id::text = fartoy_id
    UNION ALL
    SELECT lost.*, rule, vessel_id, orgnr
    FROM lost JOIN signs ON clean = upper(regexp_replace(callsign, '[^0-9A-Za-z]', '', 'g')) AND clean != ''
    UNION ALL
    SELECT lost.*, 4, NULL, NULL FROM lost
),
sole AS (FROM offers QUALIFY count(*) OVER (PARTITION BY fartoy_id, callsign, rule) = 1)
SELECT
    fartoy_id, callsign, n_lines, ['vessel_id', 'clean_sign', 'former_sign', 'none'][rule] AS method, vessel_id, orgnr
FROM sole
QUALIFY rule = min(rule) OVER (PARTITION BY fartoy_id, callsign)
