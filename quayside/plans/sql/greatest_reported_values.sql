-- uses: counted_lines
SELECT
    fartoy_id, year, callsign, max(fartoynavn) AS note_name, max(lengdegruppe) AS length_group,
    max(redskap_hovedgruppe) AS primary_gear, max(besetning) AS max_crew, max(bruttotonnasje_annen) AS gt
FROM counted_lines
GROUP BY ALL
