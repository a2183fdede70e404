SELECT
    grouping(year, length_group, gear)::int AS rolled_up, year, length_group, gear,
    count(*) AS n_lines, count(DISTINCT fartoy_id) AS n_vessels,
    sum(ifnull(rundvekt, 0)) / 1000 AS tonnes, sum(greatest(fangstverdi, 0)) / 1000 AS value_knok
FROM (
    SELECT *, year(siste_fangstdato)::int AS year, lengdegruppe AS length_group, redskap_hovedgruppe AS gear
    FROM fangstdata
)
GROUP BY CUBE (year, length_group, gear)
HAVING n_lines > 0
