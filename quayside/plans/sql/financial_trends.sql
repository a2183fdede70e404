-- uses: finstat_clean
WITH kept AS (
    SELECT DISTINCT ON (orgnr, year) * EXCLUDE (costs_knok, wage_cost_knok)
    FROM finstat_clean
    WHERE orgnr IS NOT NULL
    ORDER BY revenue_knok DESC, ebitda_knok DESC, net_income_knok DESC, total_assets_knok DESC, equity_knok DESC
),
losses AS (
    SELECT orgnr, year, year - row_number() OVER (PARTITION BY orgnr ORDER BY year) AS run
    FROM kept WHERE net_income_knok < 0
),
runs AS (SELECT orgnr, year, row_number() OVER (PARTITION BY orgnr, run ORDER BY year) AS length FROM losses)
SELECT
    a.*,
    if(a.revenue_knok > 0, a.ebitda_knok / a.revenue_knok, NULL) AS operating_margin,
    if(a.total_assets_knok > 0, a.equity_knok / a.total_assets_knok, NULL) AS equity_ratio,
    if(b.revenue_knok > 0, a.revenue_knok / b.revenue_knok, NULL) AS revenue_ratio,
    ifnull(length, 0)::int AS loss_years
FROM kept a
LEFT JOIN kept b ON a.orgnr = b.orgnr AND a.year = b.year + 1
LEFT JOIN runs ON runs.orgnr = a.orgnr AND runs.year = a.year
