SELECT species, string_agg(gear, '/' ORDER BY gear) AS gear_types
FROM (SELECT DISTINCT art AS species, redskap_hovedgruppe AS gear FROM fangstdata)
GROUP BY ALL
