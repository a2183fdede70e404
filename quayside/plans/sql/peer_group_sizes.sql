-- uses: catch_agg
SELECT year, length_group, primary_gear, count(*) AS n_peers
FROM catch_agg WHERE orgnr IS NOT NULL AND catch_tonnes > 0 GROUP BY ALL
