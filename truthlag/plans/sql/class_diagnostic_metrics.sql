WITH cells AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, window_start) AS window_start, actual, predicted, sum(n)::DOUBLE AS n
    FROM partial_cells GROUP BY ALL
), counts AS (
    SELECT window_start, class_key,
           sum(if(actual = class_key AND predicted = class_key, n, 0)) AS tp,
           sum(if(actual <> class_key AND predicted = class_key, n, 0)) AS fp,
           sum(if(actual = class_key AND predicted <> class_key, n, 0)) AS fn,
           sum(if(actual <> class_key AND predicted <> class_key, n, 0)) AS tn
    FROM (SELECT DISTINCT window_start, unnest([actual, predicted]) AS class_key FROM cells)
    JOIN cells USING (window_start) GROUP BY window_start, class_key
), rates AS (
    SELECT *, tp / nullif(tp + fn, 0) AS tpr, fn / nullif(tp + fn, 0) AS fnr,
           tn / nullif(tn + fp, 0) AS tnr, fp / nullif(tn + fp, 0) AS fpr
    FROM counts
)
SELECT window_start, class_key, tpr / nullif(fpr, 0) AS plr, fnr / nullif(tnr, 0) AS nlr,
       plr / nullif(nlr, 0) AS dor, tpr - fpr AS informedness,
       tp / nullif(tp + fp, 0) - fn / nullif(fn + tn, 0) AS markedness,
       tp / nullif(tp + fp + fn, 0) AS jaccard, (tpr + tnr) / 2 AS balanced_accuracy
FROM rates
