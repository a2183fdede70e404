-- uses: current_register, sign_positions
WITH landed AS (
    SELECT vessel_id, orgnr, radio_call_sign AS callsign, max(siste_fangstdato) AS last_landing
    FROM current_register JOIN fangstdata ON vessel_id::text = fartoy_id
    WHERE snapshot_date - siste_fangstdato BETWEEN 0 AND 89
    GROUP BY ALL
)
SELECT vessel_id, orgnr, last_landing, count(mmsi) AS n_mmsi, max(live_captured_at) AS last_heard
FROM landed LEFT JOIN sign_positions USING (callsign)
GROUP BY vessel_id, orgnr, last_landing
HAVING last_heard IS NULL OR last_heard::date < last_landing
