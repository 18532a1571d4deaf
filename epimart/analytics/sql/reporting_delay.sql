SELECT dataset, state, count(*) AS periods, avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay,
       max(delay) AS max_delay
FROM (
    SELECT dataset, state, (min(received_at)::DATE - full_date)::INT AS delay
    FROM reports WHERE state IS NOT NULL AND full_date IS NOT NULL
    GROUP BY dataset, state, full_date
)
GROUP BY dataset, state
