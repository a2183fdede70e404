-- uses: lien_roles
SELECT * EXCLUDE (amount_nok) FROM lien_roles
