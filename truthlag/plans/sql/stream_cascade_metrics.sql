SELECT width_minutes, window_start, class_key, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn,
       2 * tp / (2 * tp + fp + fn) AS f1
FROM outcome_classes
