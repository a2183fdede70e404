-- uses: parsed_liens, lien_creditors
SELECT * FROM (
    SELECT orgnr, dokumentnummer, snapshot_date,
        CASE
            WHEN orgnr IS NULL THEN 'no_orgnr'
            WHEN dokumentnummer IS NULL THEN 'no_document'
            WHEN NOT well_formed THEN 'bad_json'
            WHEN full_json NOT IN (SELECT full_json FROM lien_creditors) THEN 'no_creditor'
            WHEN amount_nok IS NULL THEN 'no_amount'
            WHEN full_json IN (SELECT full_json FROM lien_creditors WHERE NOT is_focal AND NOT is_other)
                THEN 'unclassified_creditor'
        END AS reason
    FROM parsed_liens
)
WHERE reason IS NOT NULL
