-- uses: catch_agg, financial_trends, bank_segments
SELECT
    length_group,
    (row_number() OVER (PARTITION BY length_group ORDER BY catch_value_knok DESC, orgnr))::int AS prospect_rank,
    orgnr, catch_value_knok, net_income_knok, other_belop, other_bank_names
FROM (SELECT year, length_group, orgnr, sum(catch_value_knok) AS catch_value_knok FROM catch_agg GROUP BY ALL)
JOIN financial_trends USING (orgnr, year)
LEFT JOIN bank_segments USING (orgnr)
WHERE year = 2024 AND catch_value_knok > 0 AND net_income_knok > 0 AND ifnull(is_dnb, 0) = 0
QUALIFY prospect_rank <= 20
