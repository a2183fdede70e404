-- uses: vessel_specifications, catch_with_prior_year, sign_positions, company_lending, ref_groups, latest_events
WITH peers AS (SELECT * RENAME (gear_type AS primary_gear), ref_catch_p50 AS peer_median FROM ref_groups),
joined AS (
    FROM (SELECT *, vessel_id::text AS fartoy_id, 2024 AS year FROM vessel_specifications WHERE orgnr IS NOT NULL)
    LEFT JOIN catch_with_prior_year USING (fartoy_id, orgnr)
    LEFT JOIN peers USING (length_group, primary_gear)
    LEFT JOIN sign_positions USING (callsign)
    LEFT JOIN finstat_clean USING (orgnr, year)
    LEFT JOIN ais_stats USING (orgnr)
    LEFT JOIN company_lending USING (orgnr)
    LEFT JOIN latest_events USING (orgnr)
)
SELECT
    vessel_id, orgnr, vessel_name, callsign, mmsi,
    municipality_code, length, build_year, rebuild_year, engine_power_kw, gt, vessel_age,
    length_group, gear_types, primary_gear, catch_tonnes, catch_value_knok, landing_days, n_species, max_crew,
    prior_catch, prior_value, prior_days,
    if(prior_catch > 0, round((catch_tonnes - prior_catch) * 100 / prior_catch, 1), NULL) AS yoy_catch_pct,
    if(ais_days > 0, round(catch_tonnes / ais_days, 1), NULL) AS cpue,
    if(catch_tonnes > 0, round(catch_value_knok * 1000 / catch_tonnes, 1), NULL) AS nok_per_tonne,
    ais_days, n_positions, positions_underway, ais_first_seen, ais_last_seen,
    COLUMNS('^live_'),
    revenue_knok, ebitda_knok, net_income_knok, total_assets_knok, equity_knok, wage_cost_knok, prior_net_income_knok,
    bank_segment, dnb_belop, other_belop, n_liens, other_bank_names,
    ref_n_vessels, round(COLUMNS('^ref_.*_p[0-9]+$')),
    round(catch_tonnes / peer_median, 2) AS vs_ref_catch_ratio,
    COLUMNS('^latest_'), kunngj_count_60d
FROM joined
