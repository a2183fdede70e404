-- uses: borrower_debt, current_register, financial_trends
WITH earned AS (
    SELECT orgnr, art AS species, sum(fangstverdi) AS nok
    FROM fangstdata JOIN current_register ON vessel_id::text = fartoy_id
    WHERE fangstverdi > 0 AND year(siste_fangstdato) = 2024 AND art IS NOT NULL
    GROUP BY ALL
),
scenarios AS (
    SELECT *, nok * price_drop_pct / 100 AS lost, lost > net_income_knok * 1000 AS tipped
    FROM (SELECT *, unnest([10, 25, 50]) AS price_drop_pct FROM earned)
    JOIN borrower_debt USING (orgnr)
    JOIN financial_trends USING (orgnr)
    WHERE year = 2024 AND net_income_knok >= 0
)
SELECT
    species, price_drop_pct, count(*) AS n_borrowers, sum(lost) AS lost_income_nok,
    count(*) FILTER (tipped) AS n_tipped,
    sum(if(tipped, total_nok, 0)) AS tipped_total_nok, sum(if(tipped, focal_nok, 0)) AS tipped_focal_nok
FROM scenarios
GROUP BY ALL
