WITH stored AS (
    SELECT * RENAME (state_code AS state, full_date AS week_ending) FROM flu_star
    WHERE source_code = 'cdc_fluview'
    QUALIFY row_number() OVER (PARTITION BY state_code, full_date ORDER BY flu_fact_id DESC) = 1
),
sides AS (
    SELECT state, week_ending, row_id, flu_fact_id,
           row_id IS NOT NULL AND flu_fact_id IS NOT NULL AS on_both,
           on_both AND [a.ili_pct, a.wili_pct, a.ili_cases, a.patient_visits]
               IS NOT DISTINCT FROM [b.ili_pct, b.wili_pct, b.ili_cases, b.patient_visits] AS same
    FROM staged_flu a FULL JOIN stored b USING (state, week_ending)
)
SELECT state, count(*) FILTER (same) AS matching,
       count(*) FILTER (on_both AND NOT same) AS differing,
       count(*) FILTER (flu_fact_id IS NULL) AS only_staged,
       count(*) FILTER (row_id IS NULL) AS only_stored,
       min(week_ending) FILTER (NOT same) AS first_difference
FROM sides
GROUP BY state
