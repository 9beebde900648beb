SELECT file_id, line_no,
       first(class_label ORDER BY intercept + list_sum([weights[i] * features[i] FOR i IN range(1, 14)]) DESC, class_label)::VARCHAR AS prediction,
       target
FROM data_lines CROSS JOIN sound_weights
WHERE list_count(features) = 13 AND model_name = 'candidate' GROUP BY file_id, line_no, target
