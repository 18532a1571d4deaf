WITH figures AS (
    SELECT 'flu_weekly' AS dataset, row_id, state, ili_cases AS part, patient_visits AS total,
           ili_pct AS pct, NULL AS admissions, 0.001::DOUBLE AS tolerance
    FROM flu_reports
    UNION ALL
    SELECT 'hospital_daily', row_id, state, inpatient_beds_used, inpatient_beds,
           bed_utilization_pct, covid_admissions, 0.01::DOUBLE
    FROM hospital_reports
)
SELECT dataset, row_id, 'negative_count' AS finding, state
FROM figures WHERE part < 0 OR total < 0 OR admissions < 0
UNION ALL
SELECT dataset, row_id, 'part_over_total', state FROM figures WHERE part > total
UNION ALL
SELECT dataset, row_id, 'percent_mismatch', state
FROM figures WHERE isfinite(pct) AND abs(pct - 100 * part::DOUBLE / nullif(total, 0)) > tolerance
