WITH funnel AS (
    SELECT m.producer_id, count(DISTINCT m.message_id) AS messages, count(DISTINCT s.message_id) AS valid_samples,
           count(DISTINCT p.message_id) AS matched_samples, count(p.message_id) AS pairs,
           avg((p.prediction = p.true_label)::INT) AS accuracy
    FROM sample_messages m
    LEFT JOIN valid_samples s ON s.message_id = m.message_id
    LEFT JOIN live_pairs p ON p.message_id = m.message_id
    GROUP BY ALL
)
SELECT funnel.*, (accuracy - fleet) / nullif(sqrt(fleet * (1 - fleet) / nullif(pairs, 0)), 0) AS z_score
FROM funnel, (SELECT avg((prediction = true_label)::INT) AS fleet FROM live_pairs)
