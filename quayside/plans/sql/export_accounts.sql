-- uses: finstat_clean
SELECT * FROM finstat_clean
