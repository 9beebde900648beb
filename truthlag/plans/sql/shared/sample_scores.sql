-- Every class of every model, ranked for every valid sample.
SELECT message_id, model_name, class_label::VARCHAR AS class_key,
       intercept + list_sum([weights[i] * features[i] FOR i IN range(1, 14)]) AS score,
       row_number() OVER (PARTITION BY message_id, model_name ORDER BY score DESC, class_label) AS place
FROM valid_samples CROSS JOIN sound_weights
