-- uses: vessel_identities, finstat_clean
SELECT * EXCLUDE (year) FROM vessel_identities LEFT JOIN (FROM finstat_clean WHERE year = 2024) USING (orgnr)
