-- uses: weighed_lines
WITH totals AS (SELECT fartoy_id, year, sum(rundvekt) AS total_kg FROM weighed_lines GROUP BY ALL),
gears AS (
    SELECT fartoy_id, year, first(gear ORDER BY kg DESC, gear) AS main_gear, max(kg) AS gear_kg
    FROM (SELECT fartoy_id, year, redskap_hovedgruppe AS gear, sum(rundvekt) AS kg FROM weighed_lines GROUP BY ALL)
    WHERE gear IS NOT NULL GROUP BY ALL
),
species AS (
    SELECT
        fartoy_id, year, first(art ORDER BY kg DESC, art) AS main_species,
        max(kg) AS species_kg, sum(kg * kg) AS squares
    FROM (SELECT fartoy_id, year, art, sum(rundvekt) AS kg FROM weighed_lines GROUP BY ALL)
    WHERE art IS NOT NULL GROUP BY ALL
)
SELECT
    totals.*, main_gear, gear_kg / total_kg AS main_gear_share,
    main_species, species_kg / total_kg AS main_species_share, squares / total_kg ** 2 AS species_hhi
FROM totals LEFT JOIN gears USING (fartoy_id, year) LEFT JOIN species USING (fartoy_id, year)
