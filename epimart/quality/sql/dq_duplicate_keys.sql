SELECT dataset, state, full_date, count(*) AS copies, count(DISTINCT figures) AS versions,
       max(row_id) AS current_row_id, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM (
    SELECT 'flu_weekly' AS dataset, state, week_ending AS full_date, row_id, received_at,
           [ili_pct, wili_pct, ili_cases, patient_visits] AS figures
    FROM flu_reports
    UNION ALL
    SELECT 'hospital_daily', state, report_date, row_id, received_at,
           [inpatient_beds, inpatient_beds_used, bed_utilization_pct, icu_covid_patients,
            covid_admissions, covid_admissions_suspected]
    FROM hospital_reports
)
WHERE state IS NOT NULL AND full_date IS NOT NULL
GROUP BY ALL
HAVING copies > 1
