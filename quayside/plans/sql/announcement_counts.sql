SELECT
    orgnr, count(*) AS n_events, count(*) FILTER (data_source = 'kunngjoring') AS n_announcements,
    count(*) FILTER (data_source = 'roller') AS n_role_changes,
    count(*) FILTER (data_source = 'doffin') AS n_procurement
FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM ledger)
WHERE orgnr IS NOT NULL AND (SELECT max(file_date) FROM ledger) - valid_time::date BETWEEN 0 AND 59
GROUP BY ALL
