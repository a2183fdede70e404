-- uses: current_liens, current_register
WITH loans AS (
    SELECT *, count(*) OVER (PARTITION BY dokumentnummer, orgnr, creditor_id) AS copies
    FROM current_liens JOIN current_register USING (orgnr)
),
creditors AS (
    SELECT
        creditor_id, count(DISTINCT dokumentnummer) AS n_liens, count(DISTINCT orgnr) AS n_borrowers,
        count(DISTINCT vessel_id) AS n_vessels, ifnull(sum(share_nok / copies), 0) AS exposure_nok
    FROM loans GROUP BY ALL
)
SELECT
    *, if(sum(exposure_nok) OVER () > 0, exposure_nok / sum(exposure_nok) OVER (), NULL) AS market_share,
    rank() OVER (ORDER BY n_borrowers DESC) AS borrower_rank
FROM creditors
