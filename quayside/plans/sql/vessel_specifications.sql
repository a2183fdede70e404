-- uses: current_register
SELECT
    * EXCLUDE (snapshot_date) RENAME (name AS vessel_name, radio_call_sign AS callsign, tonnage_gt AS gt),
    2026 - build_year AS vessel_age
FROM current_register
