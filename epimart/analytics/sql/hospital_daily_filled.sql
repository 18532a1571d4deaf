WITH observed AS (SELECT * FROM utilization WHERE pct IS NOT NULL),
calendar AS (
    SELECT state, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
                      AS report_date
    FROM observed GROUP BY state
)
SELECT c.state, c.report_date, pct AS bed_utilization_pct,
       (c.report_date - o.report_date)::INT AS age_days
FROM calendar c ASOF JOIN observed o ON c.state = o.state AND c.report_date >= o.report_date
WHERE c.report_date - o.report_date <= 7
