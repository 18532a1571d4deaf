SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY state, full_date))::INT AS row_no,
       state, full_date, pct
FROM (
    SELECT 'flu_weekly' AS dataset, state, week_ending AS full_date, wili_pct AS pct FROM flu
    UNION ALL
    SELECT 'hospital_daily', state, report_date, bed_utilization_pct FROM hospital
)
QUALIFY row_no <= 100
