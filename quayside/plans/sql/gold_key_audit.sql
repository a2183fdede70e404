-- uses: fleet_panel, portfolio_vessel
SELECT *, count(*) AS n_rows
FROM (
    SELECT 'fleet_panel' AS output, fartoy_id AS vessel, orgnr, year, primary_gear FROM fleet_panel
    UNION ALL
    SELECT 'portfolio_vessel', vessel_id::text, NULL, NULL, NULL FROM portfolio_vessel
)
GROUP BY ALL
HAVING n_rows > 1
