-- uses: catch_agg, financial_trends
WITH totals AS (
    SELECT
        orgnr, year, count(DISTINCT fartoy_id) AS n_vessels,
        sum(catch_tonnes) AS catch_tonnes, sum(catch_value_knok) AS catch_value_knok
    FROM catch_agg WHERE orgnr IS NOT NULL GROUP BY ALL
)
SELECT
    totals.*, revenue_knok, net_income_knok, ais_days,
    if(revenue_knok > 0, catch_value_knok / revenue_knok, NULL) AS catch_to_revenue,
    if(ais_days > 0, catch_tonnes / ais_days, NULL) AS company_cpue
FROM totals LEFT JOIN financial_trends USING (orgnr, year) LEFT JOIN ais_stats USING (orgnr)
