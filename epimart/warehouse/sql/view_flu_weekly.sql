SELECT full_date AS week_ending, epiweek, state_code AS state, ili_pct, wili_pct, ili_cases,
       patient_visits, source_name
FROM flu_star
