-- uses: vessel_identities, company_lending, latest_events
SELECT *
FROM vessel_identities
LEFT JOIN ais_stats USING (orgnr) LEFT JOIN company_lending USING (orgnr) LEFT JOIN latest_events USING (orgnr)
