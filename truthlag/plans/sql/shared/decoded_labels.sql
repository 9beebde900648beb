SELECT message_id, arrived_at, payload, doc ->> 'id' AS id, doc ->> 'true_label' AS true_label, time_stamp
FROM json_messages WHERE topic = 'labels'
