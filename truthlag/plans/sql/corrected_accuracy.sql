WITH originals AS (
    SELECT * FROM live_samples QUALIFY message_id = min(message_id) OVER (PARTITION BY id, time_stamp)
), finals AS (
    SELECT s.message_id, s.time_stamp, s.prediction,
           first(l.true_label ORDER BY l.time_stamp DESC, l.message_id DESC) AS true_label
    FROM originals s LEFT JOIN valid_labels l
      ON s.id = l.id AND l.time_stamp BETWEEN s.time_stamp AND s.time_stamp + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT time_bucket(INTERVAL 15 MINUTE, time_stamp) AS window_start, count(*) AS samples,
       count(true_label) AS labelled, count(*) FILTER (true_label = prediction) AS correct,
       avg((true_label = prediction)::INT) AS accuracy
FROM finals GROUP BY ALL
