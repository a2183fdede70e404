SELECT
    left(printf('%09d', round_even(offentlignr, 0)::bigint), 9) AS orgnr,
    regnskapsar AS year,
    totaleinntekter / 1000 AS revenue_knok,
    sumdriftskostnader / 1000 AS costs_knok,
    driftsresultat / 1000 AS ebitda_knok,
    arsresultat / 1000 AS net_income_knok,
    sumeiendeler / 1000 AS total_assets_knok,
    sumek / 1000 AS equity_knok,
    lonnskostnad / 1000 AS wage_cost_knok
FROM finstat
WHERE regnskapstypekode = 'R' AND year BETWEEN 2020 AND 2024
