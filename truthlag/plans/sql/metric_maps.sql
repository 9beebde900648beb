WITH maps AS (
    SELECT message_id,
           map_from_entries(list((class_key, tp / nullif(tp + fn, 0)) ORDER BY class_key)) AS tpr,
           map_from_entries(list((class_key, 2 * tp / nullif(2 * tp + fp + fn, 0)) ORDER BY class_key)) AS f1,
           MAP {'Overall_ACC': sum(tp) / nullif(max(total), 0)} AS overall_acc,
           MAP {'HammingLoss': sum(fn) / nullif(max(total), 0)} AS hamming_loss
    FROM rollup_classes GROUP BY message_id
)
SELECT message_id, window_start, window_end, tpr, f1, overall_acc, hamming_loss
FROM json_messages LEFT JOIN maps USING (message_id) WHERE topic = 'rollups'
