WITH signals AS (
    SELECT *, report_date - lag(report_date) OVER (PARTITION BY state ORDER BY report_date) AS gap
    FROM hospital_reports
    WHERE state IS NOT NULL AND report_date IS NOT NULL
      AND isfinite(bed_utilization_pct) AND bed_utilization_pct >= 90
)
SELECT state, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS signals,
       max(bed_utilization_pct) AS peak_pct
FROM (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY state ORDER BY report_date) AS alert
    FROM signals
)
GROUP BY state, alert
