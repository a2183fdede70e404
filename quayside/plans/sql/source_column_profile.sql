WITH cells AS (
    SELECT 'fartoy' AS table_name, * FROM (SELECT COLUMNS(*)::text FROM fartoy)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fangstdata' AS table_name, * FROM (SELECT COLUMNS(*)::text FROM fangstdata)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ais_stats' AS table_name, * FROM (SELECT COLUMNS(*)::text FROM ais_stats)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ais_live' AS table_name, * FROM (SELECT COLUMNS(*)::text FROM ais_live)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'nsr' AS table_name, * FROM (SELECT COLUMNS(*)::text FROM nsr)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'losore' AS table_name, * FROM (SELECT COLUMNS(*)::text FROM losore)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'finstat' AS table_name, * FROM (SELECT COLUMNS(*)::text FROM finstat)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ledger' AS table_name, * FROM (SELECT COLUMNS(*)::text FROM ledger)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
    count(*) FILTER (trim(cell, ' ') = '') AS n_blank,
    count(DISTINCT if(cell = '-0.0', '0.0', cell)) AS n_distinct
FROM cells
GROUP BY ALL
