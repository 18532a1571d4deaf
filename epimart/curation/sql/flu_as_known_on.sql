WITH known AS (SELECT age FROM snapshots WHERE feed = 'cdc' AND modified_at < '2026-04-11')
SELECT epiweek, week_ending, state, ili_pct, wili_pct, ili_cases, patient_visits, snapshot_id,
       age = (SELECT min(age) FROM known) AS in_curated
FROM published_flu JOIN known USING (age)
QUALIFY age = min(age) OVER (PARTITION BY state, epiweek)
