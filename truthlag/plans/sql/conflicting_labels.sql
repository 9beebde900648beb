WITH voted AS (SELECT *, count(*) OVER (PARTITION BY id, true_label) AS votes FROM valid_labels)
SELECT id, count(*) AS messages, count(DISTINCT true_label) AS distinct_labels,
       first(true_label ORDER BY votes DESC, true_label) AS majority_label,
       first(true_label ORDER BY time_stamp DESC, message_id DESC) AS latest_label,
       min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM voted GROUP BY id HAVING distinct_labels > 1
