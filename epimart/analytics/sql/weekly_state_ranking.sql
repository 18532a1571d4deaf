WITH ranked AS (
    SELECT week_ending, state, wili_pct,
           (rank() OVER (PARTITION BY week_ending ORDER BY wili_pct DESC))::INT AS week_rank,
           count(*) OVER (PARTITION BY week_ending) AS states_ranked
    FROM illness WHERE wili_pct IS NOT NULL
)
SELECT r.*, p.week_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.state = r.state AND p.week_ending = r.week_ending - 7
