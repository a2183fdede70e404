-- uses: lien_creditors
SELECT dokumentnummer, string_agg(DISTINCT holder_name, '; ' ORDER BY holder_name) FILTER (is_other) AS other_bank_names
FROM lien_creditors GROUP BY ALL
