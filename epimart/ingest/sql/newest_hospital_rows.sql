SELECT row_id, snapshot_id, report_date, texts[1] AS state, texts[3] AS inpatient_beds,
       texts[4] AS inpatient_beds_used
FROM typed_hospital
WHERE NOT landed AND report_date IS NOT NULL
ORDER BY report_date DESC, row_id
LIMIT 25000
