SELECT 'state' AS scope, state, max(wili_pct) AS max_wili FROM illness GROUP BY state
UNION ALL
SELECT 'all', NULL, max(wili_pct) FROM illness
