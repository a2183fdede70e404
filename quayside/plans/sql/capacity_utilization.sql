-- uses: fleet_panel
WITH means AS (
    SELECT
        year, length_group, primary_gear AS gear_type, count(DISTINCT fartoy_id) AS n_vessels,
        avg(round(catch_tonnes * 10)) AS tenths,
        avg(catch_tonnes / ais_days) FILTER (ais_days > 0) AS daily_rate,
        avg(COLUMNS('_knok$|_days$|^n_species$|^max_crew$'))
    FROM fleet_panel
    GROUP BY ALL
)
SELECT
    year, length_group, gear_type, n_vessels,
    round(tenths) / 10 AS avg_catch_tonnes,
    round(catch_value_knok) AS avg_catch_value_knok,
    round(landing_days) AS avg_landing_days,
    round(ais_days) AS avg_ais_das,
    round(daily_rate, 2) AS cpue_tonnes_per_das,
    round(revenue_knok) AS avg_revenue_knok,
    round(ebitda_knok) AS avg_ebitda_knok,
    round(net_income_knok) AS avg_net_income_knok,
    round(n_species, 1) AS avg_species_count,
    round(max_crew, 1) AS avg_crew
FROM means
ORDER BY ALL NULLS LAST
