-- uses: vessel_identities, catch_agg
SELECT vessel.*, catch_tonnes, catch_value_knok
FROM vessel_identities vessel
LEFT JOIN catch_agg ON year = 2024 AND fartoy_id = vessel_id::text AND catch_agg.orgnr = vessel.orgnr
