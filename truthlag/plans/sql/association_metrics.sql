WITH margins AS (
    SELECT message_id, class_key, total, tp, tp + fn AS p, tp + fp AS t FROM rollup_classes
), chi AS (
    SELECT a.message_id, sum(pow(coalesce(c.n, 0) - a.p * b.t / a.total, 2) / (a.p * b.t / a.total)) AS chi_squared
    FROM margins a JOIN margins b ON a.message_id = b.message_id AND a.p > 0 AND b.t > 0
    LEFT JOIN message_cells c ON c.topic = 'rollups' AND c.message_id = a.message_id
                             AND c.actual = a.class_key AND c.predicted = b.class_key
    GROUP BY ALL
), sums AS (
    SELECT message_id, max(total) AS size, count(*) AS classes,
           (sum(tp) * size - sum(p * t))
               / nullif(sqrt((size * size - sum(p * p)) * (size * size - sum(t * t))), 0) AS overall_mcc
    FROM margins GROUP BY message_id
)
SELECT message_id, size::BIGINT AS n, classes, chi_squared,
       sqrt(chi_squared / nullif(size * (classes - 1), 0)) AS cramers_v,
       sqrt(chi_squared / (chi_squared + size)) AS pearson_c, overall_mcc
FROM sums LEFT JOIN chi USING (message_id)
