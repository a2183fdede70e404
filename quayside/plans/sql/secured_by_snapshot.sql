-- uses: lien_creditors
SELECT
    snapshot_date, sum(if(is_focal, amount_nok, 0))::bigint AS dnb_belop,
    sum(if(is_other, amount_nok, 0))::bigint AS other_belop
FROM lien_creditors GROUP BY ALL
