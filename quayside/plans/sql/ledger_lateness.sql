WITH events AS (
    SELECT
        data_source, count(*) AS deliveries, min(file_date) - valid_time::date AS delay, max(file_date) AS last_file
    FROM ledger
    GROUP BY orgnr, data_source, summary, valid_time
)
SELECT
    data_source, sum(deliveries)::bigint AS n_rows, count(*) AS n_events, count(*) - count(delay) AS n_undated,
    count(*) FILTER (delay < 0) AS n_future, count(*) FILTER (delay > 1) AS n_late,
    median(delay) AS delay_p50, quantile_cont(delay, 0.95) AS delay_p95, max(delay)::int AS max_delay,
    max(last_file) AS last_file_date
FROM events
GROUP BY ALL
