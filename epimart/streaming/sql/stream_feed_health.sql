SELECT received_at::DATE AS received_date, count(*) AS reports,
       count(*) FILTER (state IS NULL OR report_date IS NULL) AS null_keys,
       count(*) - count(*) FILTER (isfinite(bed_utilization_pct)) AS no_utilization,
       count(*) FILTER (report_date < received_at::DATE - 1) AS late
FROM hospital_reports
GROUP BY ALL
