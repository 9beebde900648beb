SELECT message_id, id, time_stamp, prediction FROM live_samples
