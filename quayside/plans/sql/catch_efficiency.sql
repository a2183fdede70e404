-- uses: catch_agg
SELECT
    fartoy_id, orgnr, year, callsign,
    if(ais_days > 0, round(catch_tonnes / ais_days, 1), NULL) AS cpue,
    if(catch_tonnes > 0, round(catch_value_knok * 1000 / catch_tonnes, 1), NULL) AS nok_per_tonne
FROM catch_agg LEFT JOIN ais_stats USING (orgnr)
WHERE orgnr IS NOT NULL
