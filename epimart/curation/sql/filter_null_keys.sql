SELECT state, report_date, snapshot_id, row_id FROM typed_hospital
WHERE NOT landed AND state IS NOT NULL AND report_date IS NOT NULL
