SELECT
    fartoy_id, siste_fangstdato, rundvekt, fangstverdi,
    round(rundvekt / 100) / 10 AS tonnes, round(fangstverdi / 1000) AS value_knok
FROM fangstdata
