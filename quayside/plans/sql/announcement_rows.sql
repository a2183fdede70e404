-- uses: tracked_events, recent_ledger_rows
SELECT orgnr, count(*) FILTER (data_source = 'kunngjoring') AS n_rows
FROM tracked_events SEMI JOIN recent_ledger_rows USING (file_date)
GROUP BY ALL
