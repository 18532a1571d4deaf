SELECT report_date, state, inpatient_beds, inpatient_beds_used, bed_utilization_pct,
       icu_covid_patients, covid_admissions, covid_admissions_suspected, snapshot_id,
       count(*) OVER same_key AS snapshots
FROM published_hospital
WINDOW same_key AS (PARTITION BY state, report_date)
QUALIFY age = min(age) OVER same_key
