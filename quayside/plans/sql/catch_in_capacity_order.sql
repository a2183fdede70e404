-- uses: catch_agg
SELECT year, length_group, primary_gear AS gear_type, fartoy_id, orgnr, callsign, catch_tonnes
FROM catch_agg WHERE orgnr IS NOT NULL ORDER BY ALL NULLS LAST
