SELECT 'state' AS scope, state, count(pct) AS value_count, avg(pct) AS avg_utilization
FROM utilization GROUP BY state
UNION ALL
SELECT 'all', NULL, count(pct), avg(pct) FROM utilization
