SELECT message_id, id, true_label, time_stamp,
       max(time_stamp) OVER (ORDER BY date_trunc('minute', arrived_at)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
           - INTERVAL 40 SECOND AS threshold
FROM valid_labels QUALIFY time_stamp < threshold
