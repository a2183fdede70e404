-- uses: vessel_identities, sign_positions
SELECT * FROM vessel_identities LEFT JOIN sign_positions USING (callsign)
