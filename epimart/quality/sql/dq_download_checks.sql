WITH keyed AS (
    SELECT download_id, state, report_date,
           count(*) OVER (PARTITION BY download_id, state, report_date) AS copies
    FROM (
        SELECT download_id,
               row_number() OVER (ORDER BY fetched_at, download_id, record_no) AS row_id
        FROM records
    )
    JOIN typed_hospital USING (row_id)
    WHERE landed
),
shapes AS (
    SELECT download_id, coalesce(header, []) AS names,
           (7 - len(list_intersect(names, (FROM wanted_names))))::INT AS missing_columns,
           list_contains(names, 'date') AS has_date, list_contains(names, 'state') AS has_state
    FROM hhs_downloads LEFT JOIN headers USING (download_id)
    WHERE http_status < 400
)
SELECT *, records > 0 AND missing_columns = 0 AND invalid_dates + null_states + duplicate_rows = 0
              AS passed
FROM (
    SELECT download_id, count(copies) AS records, missing_columns,
           if(has_date, count(copies) - count(report_date), NULL) AS invalid_dates,
           if(has_date, count(report_date) = 0, NULL) AS all_dates_invalid,
           if(has_state, count(copies) - count(state), NULL) AS null_states,
           if(has_date AND has_state, count(*) FILTER (copies > 1), NULL) AS duplicate_rows
    FROM shapes LEFT JOIN keyed USING (download_id)
    GROUP BY download_id, missing_columns, has_date, has_state
)
