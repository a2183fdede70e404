-- uses: callsign_mmsi_pairs, live_positions
SELECT * FROM callsign_mmsi_pairs AS pairs(mmsi, callsign) LEFT JOIN live_positions USING (mmsi)
