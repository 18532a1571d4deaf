SELECT report_date, state, inpatient_beds, inpatient_beds_used, bed_utilization_pct,
       icu_covid_patients, covid_admissions, covid_admissions_suspected
FROM published_hospital WHERE age = 1
