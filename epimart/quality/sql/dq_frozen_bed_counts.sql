WITH days AS (
    SELECT h.*, y.row_id IS NULL AS starts_run
    FROM hospital h
    LEFT JOIN hospital y
        ON y.state = h.state AND y.report_date = h.report_date - 1
       AND y.inpatient_beds = h.inpatient_beds AND y.inpatient_beds_used = h.inpatient_beds_used
)
SELECT state, inpatient_beds, inpatient_beds_used, min(report_date) AS start_date,
       max(report_date) AS end_date, count(*) AS day_count
FROM (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY state ORDER BY report_date) AS run
    FROM days
)
GROUP BY state, run, inpatient_beds, inpatient_beds_used
HAVING day_count >= 3
