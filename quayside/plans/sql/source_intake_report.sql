-- uses: current_register, landings_in_scope, largest_report_files, recent_ledger_rows, callsign_mmsi_pairs
SELECT *, n_rows = 0 AS is_empty, if(source = 'nsr', (SELECT count(*) FROM callsign_mmsi_pairs), NULL) AS n_pairs
FROM (
    SELECT 'fartoy', count(DISTINCT snapshot_date), min(snapshot_date)::varchar, max(snapshot_date)::varchar, count(*)
    FROM current_register
    UNION ALL SELECT 'fangstdata', count(DISTINCT file_year), min(file_year)::varchar, max(file_year)::varchar, count(*)
    FROM landings_in_scope
    UNION ALL SELECT 'nsr', count(DISTINCT file_date), min(file_date)::varchar, max(file_date)::varchar, count(*)
    FROM nsr SEMI JOIN largest_report_files USING (file_date)
    UNION ALL SELECT 'ledger', count(DISTINCT file_date), min(file_date)::varchar, max(file_date)::varchar, count(*)
    FROM recent_ledger_rows
    UNION ALL SELECT 'ais_stats', 1, NULL, NULL, count(*) FROM ais_stats
    UNION ALL SELECT 'ais_live', 1, NULL, NULL, count(*) FROM ais_live
    UNION ALL SELECT 'losore', 1, NULL, NULL, count(*) FROM losore
    UNION ALL SELECT 'finstat', 1, NULL, NULL, count(*) FROM finstat
) AS taken(source, n_files, first_file, last_file, n_rows)
