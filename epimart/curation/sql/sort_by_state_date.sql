SELECT * EXCLUDE (row_id, received_at) FROM flu ORDER BY state, week_ending
