-- uses: counted_lines
SELECT year, art AS species, round(sum(rundvekt) / 100) / 10 AS catch_tonnes FROM counted_lines GROUP BY ALL
