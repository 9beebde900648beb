WITH statuses AS (
    SELECT s.message_id, s.time_stamp,
           CASE WHEN bool_or(l.time_stamp BETWEEN s.time_stamp AND s.time_stamp + INTERVAL 10 SECOND) THEN 'matched'
                WHEN bool_or(l.time_stamp > s.time_stamp) THEN 'late'
                WHEN count(l.id) > 0 THEN 'early' ELSE 'none' END AS status
    FROM valid_samples s LEFT JOIN valid_labels l ON s.id = l.id GROUP BY s.message_id, s.time_stamp
)
SELECT time_bucket(INTERVAL 5 MINUTE, time_stamp) AS window_start, count(*) AS samples,
       count(*) FILTER (status = 'matched') AS matched, count(*) FILTER (status = 'late') AS label_late,
       count(*) FILTER (status = 'early') AS label_early, count(*) FILTER (status = 'none') AS unlabelled,
       avg((status = 'matched')::INT) AS coverage
FROM statuses GROUP BY ALL
