SELECT *, (max(last_received::DATE) OVER () - last_received::DATE)::INT AS quiet_days,
       quiet_days > 28 AS is_silent
FROM (
    SELECT state, max(received_at) AS last_received, max(week_ending) AS last_week
    FROM flu_reports WHERE state IS NOT NULL AND week_ending IS NOT NULL
    GROUP BY state
)
