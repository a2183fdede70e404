-- uses: counted_lines, current_register
SELECT fartoy_id, year, callsign, siste_fangstdato, art, rundvekt, vessel_id, orgnr, name
FROM counted_lines LEFT JOIN current_register ON radio_call_sign = callsign
