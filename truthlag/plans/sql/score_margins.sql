SELECT a.message_id, a.model_name, a.class_key AS prediction, a.score AS top_score,
       b.class_key AS runner_up, a.score - b.score AS margin
FROM sample_scores a
LEFT JOIN sample_scores b ON a.message_id = b.message_id AND a.model_name = b.model_name AND b.place = 2
WHERE a.place = 1
