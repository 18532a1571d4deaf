SELECT * FROM illness WHERE wili_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state ORDER BY wili_pct DESC, week_ending) = 1
