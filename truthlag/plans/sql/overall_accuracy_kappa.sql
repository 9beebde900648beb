WITH windows AS (
    SELECT window_start, max(total)::BIGINT AS n, sum(tp) / n AS accuracy,
           sum((tp + fn) * (tp + fp)) / n / n AS pe, sqrt(accuracy * (1 - accuracy) / n) AS se
    FROM outcome_classes WHERE width_minutes = 5 GROUP BY window_start
)
SELECT window_start, n, accuracy, accuracy - 1.96 * se AS accuracy_low, accuracy + 1.96 * se AS accuracy_high,
       (accuracy - pe) / nullif(1 - pe, 0) AS kappa, kappa - 1.96 * se / nullif(1 - pe, 0) AS kappa_low,
       kappa + 1.96 * se / nullif(1 - pe, 0) AS kappa_high
FROM windows
