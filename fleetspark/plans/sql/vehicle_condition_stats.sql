SELECT * FROM condition_stats
