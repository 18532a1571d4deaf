SELECT location_id, date_id, source_id, hospital_fact_id, inpatient_beds, inpatient_beds_used,
       bed_utilization_pct, source_code, source_name, full_date, epiweek, year, month, state_code
FROM hospital_star
