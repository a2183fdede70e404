SELECT
    fartoy_id, art, siste_fangstdato, rundvekt, fangstverdi, fangstverdi / rundvekt AS nok_per_kg,
    median(nok_per_kg) OVER (PARTITION BY art, date_trunc('month', siste_fangstdato)) AS median_nok_per_kg
FROM fangstdata
WHERE art IS NOT NULL AND siste_fangstdato IS NOT NULL AND rundvekt > 0 AND fangstverdi > 0
QUALIFY nok_per_kg > 3 * median_nok_per_kg OR nok_per_kg < median_nok_per_kg / 3
