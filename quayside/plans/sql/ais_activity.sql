SELECT * FROM ais_stats
