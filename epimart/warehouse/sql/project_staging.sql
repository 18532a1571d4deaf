SELECT report_date, state, inpatient_beds, inpatient_beds_used, bed_utilization_pct, row_id
FROM staged_hospital
