-- uses: borrower_debt, current_register
SELECT
    art AS species, count(DISTINCT orgnr) AS n_borrowers,
    sum(total_nok * weight) AS total_nok, sum(focal_nok * weight) AS focal_nok
FROM (
    SELECT *, fangstverdi / sum(fangstverdi) OVER (PARTITION BY orgnr) AS weight
    FROM fangstdata JOIN current_register ON vessel_id::text = fartoy_id JOIN borrower_debt USING (orgnr)
    WHERE fangstverdi > 0 AND year(siste_fangstdato) = 2024
)
GROUP BY ALL
