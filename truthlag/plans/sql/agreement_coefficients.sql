WITH classes AS (
    SELECT *, (2 * tp + fp + fn) / nullif(2 * total, 0) AS m FROM rollup_classes
), sums AS (
    SELECT message_id, max(total)::BIGINT AS n, sum(tp) / nullif(n, 0) AS po, greatest(count(*), 2) AS size,
           sum(m * m) AS scott, sum(m * (1 - m)) / (size - 1) AS gwet,
           sum(tp * tp) / nullif(sum((tp + fn) * (tp + fp)), 0) AS bangdiwala_b
    FROM classes GROUP BY message_id
)
SELECT message_id, n, (po - scott) / nullif(1 - scott, 0) AS scott_pi, (po - gwet) / (1 - gwet) AS gwet_ac1,
       (po - 1 / size) / (1 - 1 / size) AS bennett_s,
       (po + (1 - po) / (2 * n) - scott) / nullif(1 - scott, 0) AS krippendorff_alpha, bangdiwala_b
FROM sums
