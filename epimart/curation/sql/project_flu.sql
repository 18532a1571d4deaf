SELECT epiweek, week_ending, state, ili_pct, wili_pct, ili_cases, patient_visits,
       snapshot_id, row_id
FROM typed_flu WHERE NOT landed AND state IS NOT NULL AND week_ending IS NOT NULL
