-- uses: catch_agg, finstat_clean, sign_positions, company_lending
SELECT * EXCLUDE (mmsi)
FROM (FROM catch_agg WHERE orgnr IS NOT NULL)
LEFT JOIN ais_stats USING (orgnr)
LEFT JOIN finstat_clean USING (orgnr, year)
LEFT JOIN sign_positions USING (callsign)
LEFT JOIN company_lending USING (orgnr)
