-- uses: current_liens
SELECT
    orgnr, count(DISTINCT dokumentnummer) AS n_liens, count(DISTINCT creditor_id) AS n_creditors,
    ifnull(sum(share_nok), 0) AS total_nok, ifnull(sum(share_nok) FILTER (is_focal), 0) AS focal_nok
FROM current_liens
GROUP BY ALL
