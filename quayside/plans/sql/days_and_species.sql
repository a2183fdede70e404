-- uses: counted_lines
SELECT fartoy_id, year, callsign, count(DISTINCT siste_fangstdato) AS landing_days, count(DISTINCT art) AS n_species
FROM counted_lines
GROUP BY ALL
