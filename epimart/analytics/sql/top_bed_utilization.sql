SELECT (row_number() OVER (ORDER BY pct DESC, state, report_date))::INT AS place,
       state, report_date, pct AS bed_utilization_pct
FROM utilization WHERE pct IS NOT NULL
QUALIFY place <= 10
