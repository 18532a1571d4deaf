SELECT state, report_date, count(pct) OVER one_week AS days_7, avg(pct) OVER one_week AS mean_7,
       avg(pct) OVER four_weeks AS mean_28, max(pct) OVER four_weeks AS max_28
FROM utilization
WINDOW one_week AS (PARTITION BY state ORDER BY report_date RANGE INTERVAL 6 DAY PRECEDING),
       four_weeks AS (PARTITION BY state ORDER BY report_date RANGE INTERVAL 27 DAY PRECEDING)
