WITH deliveries AS (
    SELECT 1 AS delivery, count(*) = (SELECT count(*) FROM staged_hospital) AS committed
    FROM hospital_reports WHERE report_date IS NOT NULL AND length(state) <= 10
    UNION ALL
    SELECT 2, true
), seen(committed, table_name, row_count, view_rows, count_sum) AS (
    SELECT false, 'dim_location', count(*), NULL, NULL FROM dim_location
    UNION ALL
    SELECT false, 'dim_date', count(*), NULL, NULL FROM dim_date
    UNION ALL
    SELECT false, 'fact_flu_weekly', (SELECT count(*) FROM fact_flu_weekly), count(*),
           sum(ili_cases)
    FROM flu_star
    UNION ALL
    SELECT false, 'fact_hospital_daily', (SELECT count(*) FROM fact_hospital_daily), count(*),
           sum(inpatient_beds_used)
    FROM hospital_star
    UNION ALL
    SELECT true, 'dim_location', count(*), NULL, NULL
    FROM (SELECT state_code FROM dim_location UNION SELECT state FROM staged_keys)
    UNION ALL
    SELECT true, 'dim_date', count(*), NULL, NULL
    FROM (SELECT full_date FROM dim_date UNION SELECT full_date FROM staged_keys)
    UNION ALL
    SELECT true, 'fact_flu_weekly', count(*), count(*), sum(ili_cases) FROM staged_flu
    UNION ALL
    SELECT true, 'fact_hospital_daily', count(*), count(*), sum(inpatient_beds_used)
    FROM staged_hospital
)
SELECT delivery, table_name, committed, row_count, view_rows, count_sum::BIGINT AS count_sum
FROM deliveries JOIN seen USING (committed)
