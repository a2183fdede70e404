SELECT * FROM ais_live AS live(mmsi, live_lat, live_lon, live_sog, live_nav_status, live_captured_at)
