WITH gaps AS (
    SELECT l.message_id, l.id, l.true_label, l.time_stamp, epoch_us(l.time_stamp) - epoch_us(s.time_stamp) AS gap,
           EXISTS (SELECT 1 FROM decoded_samples d WHERE d.id = l.id) AS id_seen
    FROM valid_labels l LEFT JOIN valid_samples s ON s.id = l.id
)
SELECT message_id, id, true_label, time_stamp,
       CASE WHEN max(gap) > 0 THEN 'too_late' WHEN max(gap) < 0 THEN 'too_early'
            WHEN bool_or(id_seen) THEN 'sample_invalid' ELSE 'no_sample' END AS reason,
       coalesce(min(gap) FILTER (gap > 0), max(gap)) AS gap_us
FROM gaps GROUP BY message_id, id, true_label, time_stamp
HAVING count(*) FILTER (gap BETWEEN 0 AND 10000000) = 0
