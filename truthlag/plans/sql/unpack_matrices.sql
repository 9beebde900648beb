SELECT * EXCLUDE (arrived_at) FROM message_cells
