SELECT s.*, class_key AS prediction
FROM valid_samples s JOIN sample_scores USING (message_id)
WHERE model_name = 'live' AND place = 1
