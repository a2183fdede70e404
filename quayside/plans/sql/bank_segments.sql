-- uses: lien_creditors
SELECT
    orgnr,
    bool_or(is_focal)::int AS is_dnb,
    bool_or(is_other)::int AS is_other_bank,
    sum(if(is_focal, amount_nok, 0))::bigint AS dnb_belop,
    sum(if(is_other, amount_nok, 0))::bigint AS other_belop,
    count(DISTINCT dokumentnummer) AS n_liens,
    string_agg(DISTINCT holder_name, '; ' ORDER BY holder_name) FILTER (is_other) AS other_bank_names
FROM lien_creditors
WHERE orgnr IS NOT NULL
GROUP BY ALL
