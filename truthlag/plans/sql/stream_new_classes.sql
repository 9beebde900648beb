SELECT true_label, message_id, arrived_at, time_stamp,
       true_label IN (SELECT class_label::VARCHAR FROM sound_weights WHERE model_name = 'live') AS known_to_model
FROM valid_labels QUALIFY row_number() OVER (PARTITION BY true_label ORDER BY arrived_at, message_id) = 1
