-- uses: catch_agg
SELECT
    fartoy_id, orgnr, year, callsign, length_group, primary_gear, catch_tonnes,
    count(*) OVER peers AS n_peers,
    rank() OVER (peers ORDER BY catch_tonnes DESC) AS catch_rank,
    percent_rank() OVER (peers ORDER BY catch_tonnes) AS catch_percentile,
    catch_tonnes / median(catch_tonnes) OVER peers AS vs_median
FROM catch_agg
WHERE orgnr IS NOT NULL AND catch_tonnes > 0
WINDOW peers AS (PARTITION BY year, length_group, primary_gear)
