-- uses: counted_lines, current_register
SELECT
    fartoy_id, orgnr, year, callsign,
    max(fartoynavn) AS note_name, max(name) AS register_name, max(ifnull(name, fartoynavn)) AS vessel_name
FROM counted_lines LEFT JOIN current_register ON radio_call_sign = callsign
GROUP BY ALL
