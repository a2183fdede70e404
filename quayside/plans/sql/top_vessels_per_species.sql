-- uses: weighed_lines
SELECT
    year, species,
    (row_number() OVER (PARTITION BY year, species ORDER BY total_kg DESC, fartoy_id))::int AS vessel_rank,
    fartoy_id, total_kg, total_kg / sum(total_kg) OVER (PARTITION BY year, species) AS species_share
FROM (SELECT year, art AS species, fartoy_id, sum(rundvekt) AS total_kg FROM weighed_lines GROUP BY ALL)
WHERE species IS NOT NULL
QUALIFY vessel_rank <= 10
