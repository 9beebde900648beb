SELECT message_id, id, true_label, time_stamp FROM valid_labels
