SELECT dataset, state, last_before, first_after,
       len(range(step, first_after - last_before, step))::INT AS missing_periods
FROM (
    SELECT dataset, state, if(dataset = 'flu_weekly', 7, 1) AS step, full_date AS first_after,
           lag(full_date) OVER (PARTITION BY dataset, state ORDER BY full_date) AS last_before
    FROM reports WHERE state IS NOT NULL AND full_date IS NOT NULL
)
WHERE first_after - last_before > step
