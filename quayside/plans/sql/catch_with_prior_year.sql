-- uses: catch_agg, finstat_clean
WITH earlier(fartoy_id, prior_catch, prior_value, prior_days, prior_net_income_knok) AS (
    SELECT fartoy_id, catch_tonnes, catch_value_knok, landing_days, net_income_knok
    FROM catch_agg LEFT JOIN finstat_clean USING (orgnr, year)
    WHERE year = 2023
)
SELECT * EXCLUDE (year, callsign, vessel_name, gt)
FROM catch_agg LEFT JOIN earlier USING (fartoy_id)
WHERE year = 2024 AND orgnr IS NOT NULL
