SELECT *, list_reduce(list(wili_pct) OVER (PARTITION BY state ORDER BY week_ending),
                      lambda level, observed: 0.3 * observed + 0.7 * level) AS smoothed
FROM illness WHERE wili_pct IS NOT NULL
