SELECT i.state, lag_weeks::INT AS lag_weeks, count(*) AS pairs,
       if(min(wili_pct) < max(wili_pct) AND max(mean) - min(mean) > 1e-9,
          corr(wili_pct, mean), NULL)
           AS correlation
FROM (SELECT *, unnest(range(5)) AS lag_weeks FROM illness WHERE wili_pct IS NOT NULL) i
JOIN (
    SELECT state, week_ending, avg(pct) AS mean FROM utilization WHERE pct IS NOT NULL GROUP BY ALL
) u ON u.state = i.state AND u.week_ending = i.week_ending + 7 * lag_weeks::INT
GROUP BY ALL
HAVING pairs >= 10
