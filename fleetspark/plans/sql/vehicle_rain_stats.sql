SELECT * FROM rain_stats
