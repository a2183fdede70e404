-- uses: tracked_events, recent_ledger_rows
SELECT DISTINCT ON (orgnr, data_source) *
FROM tracked_events
WHERE file_date IN (SELECT file_date FROM recent_ledger_rows)
ORDER BY valid_time DESC NULLS LAST, summary DESC NULLS LAST, file_date DESC
