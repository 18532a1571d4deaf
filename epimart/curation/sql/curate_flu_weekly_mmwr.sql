SELECT epiweek, sunday + 6 AS week_ending, state, ili_pct, wili_pct, ili_cases, patient_visits,
       (sunday + 6 - iso_saturday)::INT AS iso_shift_days
FROM (
    SELECT * RENAME (week_ending AS iso_saturday),
           make_date(epiweek // 100, 1, 4) AS january_4,
           january_4 - dayofweek(january_4)::INT + 7 * (epiweek % 100 - 1) AS sunday
    FROM typed_flu
    WHERE snapshot_id = (SELECT snapshot_id FROM snapshots WHERE feed = 'cdc' AND age = 1)
)
WHERE state IS NOT NULL AND year(sunday + 3) = epiweek // 100
QUALIFY row_id = max(row_id) OVER (PARTITION BY epiweek, state)
