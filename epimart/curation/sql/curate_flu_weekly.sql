SELECT epiweek, week_ending, state, ili_pct, wili_pct, ili_cases, patient_visits
FROM published_flu WHERE age = 1
