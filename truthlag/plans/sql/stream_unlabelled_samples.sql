SELECT message_id, id, time_stamp, prediction FROM live_samples
WHERE message_id NOT IN (SELECT message_id FROM live_pairs)
