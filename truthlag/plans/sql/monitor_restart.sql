SELECT time_bucket(INTERVAL 5 MINUTE, time_stamp) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       true_label AS actual, prediction AS predicted, count(*) AS n
FROM live_pairs GROUP BY ALL
