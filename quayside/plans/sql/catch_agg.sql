-- uses: counted_lines, current_register
SELECT
    fartoy_id, orgnr, year, callsign,
    max(ifnull(name, fartoynavn)) AS vessel_name,
    max(lengdegruppe) AS length_group,
    list_aggregate(list_sort(list_distinct(list(redskap_hovedgruppe))), 'string_agg', '/') AS gear_types,
    max(redskap_hovedgruppe) AS primary_gear,
    round(sum(rundvekt) / 100) / 10 AS catch_tonnes,
    round(sum(greatest(fangstverdi, 0)) / 1000) AS catch_value_knok,
    count(DISTINCT siste_fangstdato) AS landing_days,
    count(DISTINCT art) AS n_species,
    max(besetning) AS max_crew,
    max(bruttotonnasje_annen) AS gt
FROM counted_lines LEFT JOIN current_register ON radio_call_sign = callsign
GROUP BY ALL
