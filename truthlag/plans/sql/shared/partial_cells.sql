SELECT * FROM message_cells WHERE topic = 'matrices' AND window_start IS NOT NULL
