WITH loaded AS (
    SELECT * FROM run_rows WHERE length(state) <= 10
    QUALIFY count(DISTINCT dataset) OVER (PARTITION BY run_date) = 2
),
so_far AS (
    SELECT r.run_date, l.run_date AS loaded_on, dataset, state, full_date,
           l.run_date = max(l.run_date) OVER (PARTITION BY r.run_date) AS is_latest
    FROM runs r LEFT JOIN loaded l ON l.run_date <= r.run_date
)
SELECT run_date, coalesce(max(loaded_on) = run_date, false) AS succeeded,
       count(DISTINCT state) AS locations, count(DISTINCT full_date) AS dates,
       count(*) FILTER (is_latest AND dataset = 'flu_weekly') AS flu_facts,
       count(*) FILTER (is_latest AND dataset = 'hospital_daily') AS hospital_facts
FROM so_far
GROUP BY run_date
