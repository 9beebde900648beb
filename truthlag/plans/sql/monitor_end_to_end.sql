SELECT * EXCLUDE (width_minutes) FROM live_metrics WHERE width_minutes = 5
