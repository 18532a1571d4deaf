SELECT state, min(report_date) AS start_date, max(report_date) AS end_date,
       count(*)::INT AS day_count, max(pct) AS peak_pct,
       first(report_date ORDER BY pct DESC, report_date) AS peak_date
FROM (
    SELECT *,
           report_date - (row_number() OVER (PARTITION BY state ORDER BY report_date))::INT AS run
    FROM utilization WHERE pct >= 90
)
GROUP BY state, run
