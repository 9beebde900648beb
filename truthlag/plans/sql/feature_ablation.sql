WITH means AS (
    SELECT feature, place, avg(features[place]) AS mean FROM valid_samples CROSS JOIN feature_names
    GROUP BY feature, place
), variants AS (
    SELECT message_id, feature, first(class_label ORDER BY
        intercept + list_sum([weights[i] * if(i = place, mean, features[i]) FOR i IN range(1, 14)]) DESC, class_label
    )::VARCHAR AS ablated
    FROM valid_samples CROSS JOIN means CROSS JOIN sound_weights
    WHERE model_name = 'live' GROUP BY message_id, feature
)
SELECT feature, count(prediction) AS pairs, count(*) FILTER (prediction <> ablated) AS changed,
       avg((prediction = true_label)::INT) AS accuracy, avg((ablated = true_label)::INT) AS ablated_accuracy
FROM feature_names LEFT JOIN variants USING (feature) LEFT JOIN live_pairs USING (message_id)
GROUP BY feature
