-- uses: catch_agg
SELECT * EXCLUDE (vessel_name, n_species) FROM catch_agg WHERE orgnr IS NOT NULL AND catch_tonnes > 0 AND year = 2024
