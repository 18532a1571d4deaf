WITH seeds(dataset, source_code, seed_name) AS (
    VALUES ('flu_weekly', 'cdc_fluview', 'CDC FluView (ILI)'),
           ('hospital_daily', 'hhs_hospital', 'HHS Hospital Capacity')
)
SELECT dataset AS view_name, state, full_date,
       CASE WHEN dataset = 'flu_weekly' THEN if(d.date_id IS NULL, r.epiweek, d.epiweek) END
           AS epiweek,
       pct, part_count, total_count, coalesce(source_name, seed_name) AS source_name
FROM run_rows r
JOIN seeds USING (dataset)
LEFT JOIN dim_source USING (source_code)
LEFT JOIN dim_date d USING (full_date)
WHERE run_date = (SELECT max(run_date) FROM runs) AND length(state) <= 10
