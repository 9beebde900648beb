SELECT s.message_id AS sample_message_id, l.message_id AS label_message_id, s.id, s.time_stamp,
       l.true_label, epoch_us(l.time_stamp) - epoch_us(s.time_stamp) AS delay_us
FROM valid_samples s JOIN valid_labels l
  ON s.id = l.id AND l.time_stamp BETWEEN s.time_stamp AND s.time_stamp + INTERVAL 10 SECOND
