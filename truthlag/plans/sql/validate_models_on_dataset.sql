WITH predictions AS (
    SELECT model_name, file_id, line_no, target,
           first(class_label ORDER BY intercept + list_sum([weights[i] * features[i] FOR i IN range(1, 14)]) DESC, class_label)::VARCHAR AS prediction
    FROM usable_rows CROSS JOIN sound_weights WHERE folder = 'val' GROUP BY model_name, file_id, line_no, target
), counts AS (
    SELECT model_name, class_key, count(*) FILTER (target = class_key) AS actual_total,
           count(*) FILTER (prediction = class_key) AS predicted_total, count(*) FILTER (target = prediction) AS tp
    FROM (SELECT *, unnest(list_distinct([target, prediction])) AS class_key FROM predictions)
    GROUP BY model_name, class_key
)
SELECT *, tp / nullif(actual_total, 0) AS tpr, tp / nullif(predicted_total, 0) AS ppv,
       2 * tp / (actual_total + predicted_total) AS f1
FROM counts
