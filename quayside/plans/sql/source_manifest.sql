SELECT *, '2026-02-28T08:00:00Z' AS uploaded_at
FROM (
    SELECT 'fartoy', count(*), 11 FROM fartoy
    UNION ALL SELECT 'fangstdata', count(*), 13 FROM fangstdata
    UNION ALL SELECT 'ais_stats', count(*), 6 FROM ais_stats
    UNION ALL SELECT 'ais_live', count(*), 6 FROM ais_live
    UNION ALL SELECT 'nsr', count(*), 3 FROM nsr
    UNION ALL SELECT 'losore', count(*), 4 FROM losore
    UNION ALL SELECT 'finstat', count(*), 10 FROM finstat
    UNION ALL SELECT 'ledger', count(*), 5 FROM ledger
) AS sizes(output, "rows", cols)
