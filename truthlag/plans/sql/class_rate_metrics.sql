SELECT window_start, class_key, tp / nullif(tp + fn, 0) AS tpr, tn / nullif(tn + fp, 0) AS tnr,
       tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv, fp / nullif(fp + tn, 0) AS fpr,
       fn / nullif(fn + tp, 0) AS fnr, 2 * tp / (2 * tp + fp + fn) AS f1,
       (tp * tn - fp * fn) / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc
FROM outcome_classes WHERE width_minutes = 5
