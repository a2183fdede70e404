-- uses: current_register, sign_positions
SELECT
    floor(live_lat)::int AS lat_cell, floor(live_lon)::int AS lon_cell, count(*) AS n_vessels,
    count(DISTINCT orgnr) AS n_owners, count(*) FILTER (live_nav_status = 7) AS n_fishing,
    avg(live_sog) FILTER (live_sog >= 0 AND live_sog < 102.3) AS mean_sog
FROM (
    SELECT DISTINCT ON (vessel_id) *
    FROM current_register JOIN sign_positions ON radio_call_sign = callsign
    WHERE abs(live_lat) <= 90 AND abs(live_lon) <= 180 AND live_captured_at IS NOT NULL
    ORDER BY live_captured_at DESC, mmsi
)
GROUP BY ALL
