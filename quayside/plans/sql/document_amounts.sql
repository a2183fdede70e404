-- uses: parsed_liens
SELECT orgnr, dokumentnummer, snapshot_date, well_formed, amount_nok, len(roles)::int AS n_roles FROM parsed_liens
