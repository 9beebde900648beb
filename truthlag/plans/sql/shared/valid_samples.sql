SELECT * FROM decoded_samples
WHERE id IS NOT NULL AND time_stamp IS NOT NULL AND list_count(features) = 13
