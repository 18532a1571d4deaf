SELECT state, week_ending, i.state IS NOT NULL AS has_flu, wili_pct,
       coalesce(days, 0) AS hospital_days, avg_utilization
FROM illness i
FULL JOIN (
    SELECT state, week_ending, count(*) AS days, avg(pct) AS avg_utilization
    FROM utilization GROUP BY ALL
) USING (state, week_ending)
