-- uses: catch_agg
SELECT
    year, round(avg(round(catch_tonnes * 10))) / 10 AS avg_catch_tonnes,
    round(avg(catch_value_knok)) AS avg_catch_value_knok, round(avg(landing_days)) AS avg_landing_days
FROM catch_agg WHERE orgnr IS NOT NULL GROUP BY ALL
