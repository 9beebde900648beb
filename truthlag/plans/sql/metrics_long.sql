WITH counts AS (
    SELECT *, window_start + INTERVAL 15 MINUTE AS window_end, [n / (2 * tp + fp + fn) FOR n IN errors] AS shares
    FROM outcome_classes WHERE width_minutes = 15
)
SELECT window_start, window_end, unnest(['ACC', 'G', 'DP', 'CEN']) AS metric, class_key, unnest([
    (tp + tn) / total,
    tp / nullif(sqrt((tp + fp) * (tp + fn)), 0),
    CASE WHEN least(tp, tn, fp, fn) > 0 THEN sqrt(3) / pi() * log10(tp * tn / (fp * fn)) END,
    coalesce(list_sum([-q * ln(q) / ln(2 * (k - 1)) FOR q IN shares]), 0)
]) AS metric_value
FROM counts
UNION ALL
SELECT window_start, window_end, 'Overall_ACC', 'Overall_ACC', sum(tp) / max(total) FROM counts GROUP BY ALL
