-- uses: current_register, callsign_mmsi_pairs
SELECT * FROM (
    SELECT
        radio_call_sign AS callsign, count(*) AS n_vessels, count(DISTINCT orgnr) AS n_owners,
        (SELECT count(*) FROM callsign_mmsi_pairs pair WHERE pair.callsign = radio_call_sign) AS n_pairs
    FROM current_register
    WHERE radio_call_sign IS NOT NULL
    GROUP BY radio_call_sign
)
WHERE n_vessels > 1 OR n_pairs > 1
