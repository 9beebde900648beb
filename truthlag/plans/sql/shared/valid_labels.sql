SELECT * FROM decoded_labels
WHERE id IS NOT NULL AND true_label IS NOT NULL AND time_stamp IS NOT NULL
