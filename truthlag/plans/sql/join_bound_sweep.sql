WITH candidates AS (
    SELECT s.message_id, prediction = true_label AS correct, epoch_us(l.time_stamp) - epoch_us(s.time_stamp) AS delay
    FROM live_samples s JOIN valid_labels l USING (id)
)
SELECT bound_seconds, count(message_id) AS pairs, count(DISTINCT message_id) AS matched_samples,
       count(DISTINCT message_id) / nullif((SELECT count(*) FROM valid_samples), 0) AS coverage,
       avg(correct::INT) AS accuracy
FROM (VALUES (1), (5), (10), (30), (60), (300)) bounds(bound_seconds)
LEFT JOIN candidates ON delay BETWEEN 0 AND bound_seconds * 1000000
GROUP BY bound_seconds
