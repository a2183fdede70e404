-- uses: lien_creditors
SELECT orgnr, dokumentnummer, snapshot_date, role_no, role_group, holder_id, holder_name, amount_nok, is_focal, is_other
FROM lien_creditors
