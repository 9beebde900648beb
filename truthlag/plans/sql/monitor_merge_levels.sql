SELECT * FROM live_metrics
