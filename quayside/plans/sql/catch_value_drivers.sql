-- uses: current_register
WITH sold AS (
    SELECT orgnr, year(siste_fangstdato)::int AS year, art, sum(rundvekt) AS kg, sum(fangstverdi) AS nok
    FROM fangstdata JOIN current_register ON fartoy_id = vessel_id::varchar
    WHERE rundvekt > 0 AND fangstverdi > 0 AND orgnr IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(b.orgnr, a.orgnr) AS orgnr,
    coalesce(b.year, a.year + 1) AS year,
    ifnull(sum(a.nok), 0) AS prior_nok,
    ifnull(sum((b.kg - a.kg) * (a.nok / a.kg)), 0) AS volume_nok,
    ifnull(sum((b.nok / b.kg - a.nok / a.kg) * b.kg), 0) AS price_nok,
    ifnull(sum(b.nok) FILTER (a.nok IS NULL), 0) AS gained_nok,
    ifnull(sum(a.nok) FILTER (b.nok IS NULL), 0) AS dropped_nok,
    ifnull(sum(b.nok), 0) AS value_nok
FROM sold a FULL JOIN sold b ON a.orgnr = b.orgnr AND a.year + 1 = b.year AND a.art IS NOT DISTINCT FROM b.art
WHERE coalesce(b.year, a.year + 1) BETWEEN 2021 AND 2025
GROUP BY 1, 2
