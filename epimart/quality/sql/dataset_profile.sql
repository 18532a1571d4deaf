SELECT 'flu_weekly' AS dataset, count(*) AS row_count, count(DISTINCT state) AS states,
       min(week_ending) AS first_date, max(week_ending) AS last_date
FROM flu_reports
UNION ALL
SELECT 'hospital_daily', count(*), count(DISTINCT state), min(report_date), max(report_date)
FROM hospital_reports
