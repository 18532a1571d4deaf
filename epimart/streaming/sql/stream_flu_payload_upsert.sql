SELECT epiweek, week_ending, state, ili_pct, wili_pct, ili_cases, patient_visits
FROM curated_flu WHERE landed
QUALIFY row_id = max(row_id) OVER (PARTITION BY epiweek, state)
