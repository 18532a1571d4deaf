SELECT 'state' AS scope, state, week_ending AS latest_week, wili_pct AS latest_wili
FROM illness
QUALIFY week_ending = max(week_ending) OVER (PARTITION BY state)
UNION ALL
SELECT 'all', NULL, max(week_ending), max(wili_pct)
FROM illness WHERE week_ending = (SELECT max(week_ending) FROM illness)
