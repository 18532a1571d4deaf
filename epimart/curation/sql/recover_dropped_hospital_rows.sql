WITH reread AS (
    SELECT row_id, snapshot_id, state, bed_utilization_pct, report_date IS NOT NULL AS was_valid,
           regexp_extract(texts[2], '^[\pZ\t-\r\x85]*(\d\d/\d\d/\d{4})[\pZ\t-\r\x85]*$', 1) AS us,
           coalesce(report_date, try_strptime(us, '%m/%d/%Y')::DATE) AS day
    FROM typed_hospital WHERE NOT landed
)
SELECT row_id, snapshot_id, day AS report_date, state, bed_utilization_pct,
       CASE WHEN day IS NULL THEN 'bad_date'
            WHEN state IS NULL THEN 'bad_state'
            WHEN row_id < max(row_id) OVER rivals THEN 'superseded'
            WHEN bool_or(was_valid) OVER rivals THEN 'replaces'
            ELSE 'added' END AS outcome
FROM reread
WINDOW rivals AS (PARTITION BY snapshot_id, state, day)
QUALIFY NOT was_valid
