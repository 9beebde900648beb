-- One row per field of every sample and label message, with what is wrong with it.
SELECT 'samples' AS topic, message_id, producer_id, payload, place, feature AS field_name,
       texts[place] IS NULL AS missing,
       texts[place] IS NOT NULL AND features[place] IS NULL AS not_numeric
FROM decoded_samples CROSS JOIN feature_names
UNION ALL
SELECT 'samples', message_id, producer_id, payload, unnest([0, 14]), unnest(['id', 'time_stamp']),
       unnest([id IS NULL, time_stamp IS NULL]), false
FROM decoded_samples
UNION ALL
SELECT 'labels', message_id, NULL, payload, unnest([0, 1, 2]), unnest(['id', 'true_label', 'time_stamp']),
       unnest([id IS NULL, true_label IS NULL, time_stamp IS NULL]), false
FROM decoded_labels
