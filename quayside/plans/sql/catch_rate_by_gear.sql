-- uses: catch_agg
SELECT primary_gear, round(avg(catch_tonnes / ais_days) FILTER (ais_days > 0), 2) AS cpue_tonnes_per_das
FROM catch_agg LEFT JOIN ais_stats USING (orgnr) WHERE orgnr IS NOT NULL GROUP BY ALL
