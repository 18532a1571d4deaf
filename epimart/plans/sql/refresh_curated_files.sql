SELECT dataset, state, count(*) AS row_count, min(full_date) AS first_date,
       max(full_date) AS last_date, count(pct) AS pct_count, avg(pct) AS mean_pct
FROM run_rows
WHERE run_date = (SELECT max(run_date) FROM runs)
GROUP BY ALL
