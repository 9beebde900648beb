WITH counts AS (SELECT * FROM outcome_classes WHERE width_minutes = 5)
SELECT w.window_start, class_key, sum(c.tp + fn)::BIGINT AS actual_total,
       sum(c.tp + fp)::BIGINT AS predicted_total, sum(c.tp)::BIGINT AS tp,
       sum(c.tp) / nullif(actual_total, 0) AS tpr, sum(c.tp) / nullif(predicted_total, 0) AS ppv
FROM (SELECT DISTINCT window_start FROM counts) w JOIN counts c ON c.window_start <= w.window_start
GROUP BY w.window_start, class_key
