SELECT message_id, window_start, window_end, class_key, (tp + tn) / nullif(total, 0) AS acc,
       tp / nullif(sqrt((tp + fp) * (tp + fn)), 0) AS g,
       CASE WHEN least(tp, tn, fp, fn) > 0 THEN sqrt(3) / pi() * log10(tp * tn / (fp * fn)) END AS dp,
       coalesce(list_sum([-q * ln(q) / ln(2 * (k - 1)) FOR q IN [n / (2 * tp + fp + fn) FOR n IN errors]]), 0) AS cen
FROM rollup_classes
