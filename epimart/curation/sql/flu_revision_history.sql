WITH starts AS (
    SELECT *, [ili_pct, wili_pct, ili_cases, patient_visits] AS figures
    FROM published_flu
    QUALIFY figures IS DISTINCT FROM
        lag(figures) OVER (PARTITION BY state, epiweek ORDER BY age DESC)
)
SELECT state, epiweek, (row_number() OVER in_order)::INT AS version_no,
       ili_pct, wili_pct, ili_cases, patient_visits,
       modified_at AS valid_from, lead(modified_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY state, epiweek ORDER BY age DESC)
