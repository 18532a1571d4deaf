SELECT state, first_date, count(*)::INT AS points,
       list((report_date - first_date)::INT ORDER BY report_date) AS day_offsets,
       list(pct ORDER BY report_date) AS utilization
FROM (
    SELECT *, min(report_date) OVER (PARTITION BY state) AS first_date
    FROM utilization WHERE pct IS NOT NULL
)
GROUP BY state, first_date
