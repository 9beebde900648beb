WITH results AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, s.time_stamp) AS window_start, model_name, count(*) AS pairs,
           count(*) FILTER (class_key = true_label) AS correct
    FROM valid_samples s JOIN sample_scores USING (message_id)
    JOIN valid_labels l ON s.id = l.id AND l.time_stamp BETWEEN s.time_stamp AND s.time_stamp + INTERVAL 10 SECOND
    WHERE place = 1 GROUP BY ALL
)
SELECT *, correct / pairs AS accuracy, (rank() OVER (PARTITION BY window_start ORDER BY correct DESC))::INT AS place
FROM results
