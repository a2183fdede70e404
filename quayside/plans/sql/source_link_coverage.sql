-- uses: current_register, callsign_mmsi_pairs, finstat_clean, bank_segments, latest_events
WITH looked_up(link, no_key, matches) AS (
    SELECT 'landing_register', radiokallesignal_seddel IS NULL,
        (SELECT count(*) FROM current_register WHERE radio_call_sign = radiokallesignal_seddel)
    FROM fangstdata
    UNION ALL
    SELECT 'register_mmsi', radio_call_sign IS NULL,
        (SELECT count(*) FROM callsign_mmsi_pairs WHERE callsign = radio_call_sign)
    FROM current_register
    UNION ALL
    SELECT 'mmsi_live', mmsino IS NULL, (SELECT count(*) FROM ais_live WHERE mmsi = mmsino) FROM callsign_mmsi_pairs
    UNION ALL
    SELECT 'owner_ais', orgnr IS NULL, (SELECT count(*) FROM ais_stats WHERE orgnr = r.orgnr) FROM current_register r
    UNION ALL
    SELECT 'owner_accounts', orgnr IS NULL, (SELECT count(*) FROM finstat_clean WHERE orgnr = r.orgnr AND year = 2024)
    FROM current_register r
    UNION ALL
    SELECT 'owner_liens', orgnr IS NULL, (SELECT count(*) FROM bank_segments WHERE orgnr = r.orgnr)
    FROM current_register r
    UNION ALL
    SELECT 'owner_events', orgnr IS NULL, (SELECT count(*) FROM latest_events WHERE orgnr = r.orgnr)
    FROM current_register r
)
SELECT
    link, count(*) AS n_rows, count(*) FILTER (no_key) AS n_null_key,
    count(*) FILTER (NOT no_key AND matches = 0) AS n_unmatched,
    count(*) FILTER (matches = 1) AS n_single, count(*) FILTER (matches > 1) AS n_multiple
FROM looked_up
GROUP BY ALL
