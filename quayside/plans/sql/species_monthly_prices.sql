WITH months AS (
    SELECT
        nfc_normalize(lower(trim(art, ' '))) AS species, date_trunc('month', siste_fangstdato)::date AS month_start,
        count(*) AS n_lines, sum(rundvekt) AS total_kg, sum(fangstverdi) / sum(rundvekt) AS nok_per_kg
    FROM fangstdata
    WHERE siste_fangstdato IS NOT NULL AND rundvekt > 0 AND fangstverdi > 0 AND species != ''
    GROUP BY ALL
)
SELECT a.*, a.nok_per_kg / b.nok_per_kg AS price_ratio_12m
FROM months a LEFT JOIN months b ON a.species = b.species AND a.month_start = b.month_start + INTERVAL 12 MONTHS
