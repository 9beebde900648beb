SELECT width_minutes, time_bucket(to_minutes(width_minutes), time_stamp) AS window_start,
       window_start + to_minutes(width_minutes) AS window_end, count(*) AS pairs,
       count(*) FILTER (prediction = true_label) AS correct,
       len(list_distinct(list(prediction) || list(true_label))) AS classes,
       avg((prediction = true_label)::INT) AS accuracy
FROM live_pairs, (VALUES (1), (5), (15)) widths(width_minutes) GROUP BY ALL
