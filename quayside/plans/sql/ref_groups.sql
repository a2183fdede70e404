-- uses: peer_members
SELECT
    length_group, primary_gear AS gear_type, count(*) AS ref_n_vessels,
    quantile_cont(catch_tonnes, 0.25) AS ref_catch_p25,
    median(catch_tonnes) AS ref_catch_p50,
    quantile_cont(catch_tonnes, 0.75) AS ref_catch_p75,
    median(catch_value_knok) AS ref_value_p50,
    median(landing_days) AS ref_landing_days_p50
FROM peer_members
GROUP BY ALL
