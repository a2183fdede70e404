-- uses: lien_creditors
SELECT dokumentnummer, bool_or(is_focal)::int AS is_dnb, bool_or(is_other)::int AS is_other_bank
FROM lien_creditors GROUP BY ALL
