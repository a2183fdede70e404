SELECT mmsi, strftime(captured_at, '%Y-%m-%dT%H:%M:%SZ') AS heard_at, strftime(captured_at, '%Y-%m-%d') AS heard_on
FROM ais_live
