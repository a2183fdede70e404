WITH readable AS (SELECT *, if(json_valid(full_json), full_json, NULL) AS text FROM losore)
SELECT
    * EXCLUDE (text),
    ifnull(json_type(text) = 'OBJECT', false) AS well_formed,
    try_cast(round(try_cast(text ->> '$.krav.belop[0].belop' AS decimal(38, 12))) AS bigint) AS amount_nok,
    [
        {
            'role_group': role ->> 'rollegruppetype',
            'holder_id': role ->> '$.rolleinnehaver.organisasjonsnummer',
            'holder_name': role ->> '$.rolleinnehaver.navn'
        }
        FOR role IN if(json_type(text, '$.roller') = 'ARRAY', json_extract(text, '$.roller[*]'), NULL)
    ] AS roles
FROM readable
