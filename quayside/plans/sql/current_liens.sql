-- uses: parsed_liens, lien_creditors
WITH versions AS (
    SELECT DISTINCT ON (dokumentnummer) dokumentnummer, full_json
    FROM parsed_liens WHERE well_formed
    ORDER BY snapshot_date DESC NULLS LAST, full_json DESC
),
creditors AS (
    SELECT dokumentnummer, holder_id AS creditor_id, bool_or(is_focal) AS is_focal, amount_nok
    FROM lien_creditors JOIN versions USING (dokumentnummer, full_json)
    GROUP BY ALL
)
SELECT *, amount_nok / count(*) OVER (PARTITION BY dokumentnummer) AS share_nok
FROM (SELECT DISTINCT dokumentnummer, orgnr FROM losore WHERE orgnr IS NOT NULL) JOIN creditors USING (dokumentnummer)
