SELECT time_stamp, prediction, true_label FROM live_pairs
