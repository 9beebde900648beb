SELECT s.*, l.true_label
FROM live_samples s JOIN valid_labels l
  ON s.id = l.id AND l.time_stamp BETWEEN s.time_stamp AND s.time_stamp + INTERVAL 10 SECOND
