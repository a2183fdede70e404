-- uses: finstat_clean
SELECT
    orgnr, year, count(*) AS n_rows, count(DISTINCT filed) AS n_versions,
    count(*) FILTER (abs(revenue_knok - costs_knok - ebitda_knok) > 0.0015) AS n_unbalanced,
    count(*) FILTER (equity_knok > total_assets_knok) AS n_equity_above_assets
FROM finstat_clean filed
WHERE orgnr IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1 OR n_unbalanced + n_equity_above_assets > 0
