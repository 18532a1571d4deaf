SELECT 'flu_weekly' AS view_name, state, week_ending AS full_date, epiweek, wili_pct AS pct,
       ili_cases AS part_count, patient_visits AS total_count, 'CDC FluView (ILI)' AS source_name
FROM published_flu WHERE length(state) <= 10
QUALIFY age = min(age) OVER (PARTITION BY state, week_ending)
UNION ALL
SELECT 'hospital_daily', state, report_date, NULL, bed_utilization_pct,
       inpatient_beds_used, inpatient_beds, 'HHS Hospital Capacity'
FROM published_hospital WHERE length(state) <= 10
QUALIFY age = min(age) OVER (PARTITION BY state, report_date)
