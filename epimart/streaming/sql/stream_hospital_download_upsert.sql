SELECT report_date, state, inpatient_beds, inpatient_beds_used, bed_utilization_pct,
       icu_covid_patients, covid_admissions, covid_admissions_suspected
FROM curated_hospital WHERE landed
QUALIFY row_id = max(row_id) OVER (PARTITION BY report_date, state)
