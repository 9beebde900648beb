WITH cells AS (
    SELECT width_minutes, time_bucket(to_minutes(width_minutes), time_stamp) AS window_start, true_label AS actual,
           prediction AS predicted, count(*)::DOUBLE AS n
    FROM live_pairs, (VALUES (5), (15)) AS widths(width_minutes) GROUP BY ALL
), counts AS (
    SELECT width_minutes, window_start, class_key, sum(n) AS total,
           sum(if(actual = class_key AND predicted = class_key, n, 0)) AS tp,
           sum(if(actual <> class_key AND predicted = class_key, n, 0)) AS fp,
           sum(if(actual = class_key AND predicted <> class_key, n, 0)) AS fn,
           sum(if(actual <> class_key AND predicted <> class_key, n, 0)) AS tn,
           list(n) FILTER ((actual = class_key) <> (predicted = class_key)) AS errors,
           count(*) OVER (PARTITION BY width_minutes, window_start) AS k
    FROM (SELECT DISTINCT width_minutes, window_start, unnest([actual, predicted]) AS class_key FROM cells)
    JOIN cells USING (width_minutes, window_start) GROUP BY width_minutes, window_start, class_key
)
SELECT width_minutes, window_start, window_start + to_minutes(width_minutes) AS window_end, class_key, (tp + tn) / total AS acc,
       tp / nullif(sqrt((tp + fp) * (tp + fn)), 0) AS g,
       CASE WHEN least(tp, tn, fp, fn) > 0 THEN sqrt(3) / pi() * log10(tp * tn / (fp * fn)) END AS dp,
       coalesce(list_sum([-q * ln(q) / ln(2 * (k - 1)) FOR q IN [n / (2 * tp + fp + fn) FOR n IN errors]]), 0) AS cen
FROM counts
