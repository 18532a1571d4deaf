SELECT report_date, state, inpatient_beds, inpatient_beds_used, bed_utilization_pct,
       icu_covid_patients, covid_admissions, covid_admissions_suspected, download_id, record_no
FROM typed_hospital
JOIN (
    SELECT download_id, record_no,
           row_number() OVER (ORDER BY fetched_at, download_id, record_no) AS row_id
    FROM records
) USING (row_id)
WHERE landed AND state IS NOT NULL AND report_date IS NOT NULL
