-- uses: parsed_liens
SELECT
    orgnr, dokumentnummer, snapshot_date, generate_subscripts(roles, 1)::int AS role_no,
    unnest(roles, recursive := true), amount_nok
FROM parsed_liens
