SELECT full_date AS report_date, state_code AS state, inpatient_beds, inpatient_beds_used,
       bed_utilization_pct, source_name
FROM hospital_star
