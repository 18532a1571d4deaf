SELECT (row_number() OVER (ORDER BY wili_pct DESC NULLS LAST, state, week_ending))::INT AS place, *
FROM illness
QUALIFY place <= 10
