SELECT state, report_date, inpatient_beds, inpatient_beds_used, bed_utilization_pct, row_id,
       date_id, location_id
FROM staged_hospital
LEFT JOIN dim_date ON full_date = report_date
LEFT JOIN dim_location ON state_code = state
