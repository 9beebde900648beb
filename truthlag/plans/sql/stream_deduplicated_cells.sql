SELECT time_bucket(INTERVAL 5 MINUTE, s.time_stamp) AS window_start, true_label AS actual,
       prediction AS predicted, count(*) AS n
FROM (SELECT DISTINCT payload, id, time_stamp, prediction FROM live_samples) s
JOIN (SELECT DISTINCT id, true_label, time_stamp FROM valid_labels) l
  ON s.id = l.id AND l.time_stamp BETWEEN s.time_stamp AND s.time_stamp + INTERVAL 10 SECOND
GROUP BY ALL
