-- uses: catch_agg, finstat_clean
SELECT *
FROM (SELECT fartoy_id, orgnr, year, callsign, catch_value_knok FROM catch_agg)
LEFT JOIN finstat_clean USING (orgnr, year)
