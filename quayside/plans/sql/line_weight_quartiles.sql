SELECT
    redskap_hovedgruppe AS gear, count(*) AS n_lines,
    quantile_cont(rundvekt, 0.25) AS kg_p25, median(rundvekt) AS kg_p50, quantile_cont(rundvekt, 0.75) AS kg_p75
FROM fangstdata
WHERE rundvekt IS NOT NULL
GROUP BY ALL
