-- uses: borrower_debt, current_register
SELECT
    municipality_code, count(*) AS n_vessels, count(DISTINCT orgnr) AS n_borrowers,
    sum(total_nok / fleet) AS total_nok, sum(focal_nok / fleet) AS focal_nok
FROM (SELECT *, count(*) OVER (PARTITION BY orgnr) AS fleet FROM current_register JOIN borrower_debt USING (orgnr))
GROUP BY ALL
