-- uses: fleet_panel, portfolio_vessel, capacity_utilization
SELECT *, '2026-02-28T08:00:00Z' AS uploaded_at
FROM (
    SELECT 'fleet_panel', count(*), 36 FROM fleet_panel
    UNION ALL SELECT 'portfolio_vessel', count(*), 64 FROM portfolio_vessel
    UNION ALL SELECT 'capacity_utilization', count(*), 14 FROM capacity_utilization
) AS sizes(output, "rows", cols)
