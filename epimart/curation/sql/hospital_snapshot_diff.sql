SELECT state, report_date,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'revised' END
           AS change_type,
       o.inpatient_beds_used AS old_used, n.inpatient_beds_used AS new_used,
       o.bed_utilization_pct AS old_pct, n.bed_utilization_pct AS new_pct
FROM (FROM published_hospital WHERE age = 2) o
FULL JOIN (FROM published_hospital WHERE age = 1) n USING (state, report_date)
WHERE o.age IS NULL OR n.age IS NULL
   OR o.inpatient_beds IS DISTINCT FROM n.inpatient_beds
   OR o.inpatient_beds_used IS DISTINCT FROM n.inpatient_beds_used
   OR o.bed_utilization_pct IS DISTINCT FROM n.bed_utilization_pct
   OR o.icu_covid_patients IS DISTINCT FROM n.icu_covid_patients
   OR o.covid_admissions IS DISTINCT FROM n.covid_admissions
   OR o.covid_admissions_suspected IS DISTINCT FROM n.covid_admissions_suspected
