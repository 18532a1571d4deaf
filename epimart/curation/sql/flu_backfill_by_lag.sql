SELECT floor((e.run_date - e.week_ending) / 7)::INT AS lag_weeks, count(*) AS pairs,
       count(*) FILTER (e.wili_pct <> f.wili_pct) AS revised,
       avg(abs(e.wili_pct - f.wili_pct)) AS mean_abs_revision,
       sum(e.patient_visits) / nullif(sum(f.patient_visits), 0) AS visits_share
FROM published_flu e
JOIN (FROM published_flu QUALIFY age = min(age) OVER (PARTITION BY state, epiweek)) f
    ON e.state = f.state AND e.epiweek = f.epiweek AND e.age > f.age
WHERE e.wili_pct IS NOT NULL AND e.patient_visits IS NOT NULL
  AND f.wili_pct IS NOT NULL AND f.patient_visits IS NOT NULL
GROUP BY ALL
