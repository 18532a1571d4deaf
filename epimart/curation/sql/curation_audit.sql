SELECT feed, snapshot_id, count(*) AS raw_rows,
       count(*) FILTER (period IS NULL) AS bad_period,
       count(period) FILTER (state IS NULL) AS bad_state,
       count(period) FILTER (state IS NOT NULL AND row_id < last_id) AS superseded,
       count(period) FILTER (state IS NOT NULL AND row_id = last_id) AS kept
FROM (
    SELECT *, max(row_id) OVER (PARTITION BY feed, snapshot_id, state, period) AS last_id
    FROM (
        SELECT 'cdc' AS feed, snapshot_id, row_id, state, week_ending AS period
        FROM typed_flu WHERE NOT landed
        UNION ALL
        SELECT 'hhs', snapshot_id, row_id, state, report_date FROM typed_hospital WHERE NOT landed
    )
)
GROUP BY ALL
