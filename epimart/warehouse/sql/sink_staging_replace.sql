SELECT * EXCLUDE (row_id, received_at) FROM staged_flu
