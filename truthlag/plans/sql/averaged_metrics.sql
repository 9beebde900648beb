WITH classes AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p, coalesce(tp / nullif(tp + fn, 0), 0) AS r,
           2 * tp / (2 * tp + fp + fn) AS f, (tp + fn) / total AS weight
    FROM outcome_classes WHERE width_minutes = 15
)
SELECT window_start, 'macro' AS averaging, count(*) AS classes, avg(p) AS ppv, avg(r) AS tpr, avg(f) AS f1
FROM classes GROUP BY ALL
UNION ALL
SELECT window_start, 'weighted', count(*), sum(p * weight), sum(r * weight), sum(f * weight)
FROM classes GROUP BY ALL
UNION ALL
SELECT window_start, 'micro', count(*), sum(tp) / sum(tp + fp), sum(tp) / sum(tp + fn),
       sum(2 * tp) / sum(2 * tp + fp + fn)
FROM classes GROUP BY ALL
