SELECT 'dim_source' AS table_name, count(*) AS rows_before,
       count(*) + 2 - count(DISTINCT source_code)
           FILTER (source_code IN ('cdc_fluview', 'hhs_hospital')) AS rows_after
FROM dim_source
UNION ALL
SELECT 'dim_location', count(*),
       count(*) + (SELECT count(DISTINCT state) FROM staged_keys
                   WHERE state NOT IN (SELECT state_code FROM dim_location))
FROM dim_location
UNION ALL
SELECT 'dim_date', count(*),
       count(*) + (SELECT count(DISTINCT full_date) FROM staged_keys
                   WHERE full_date NOT IN (SELECT full_date FROM dim_date))
FROM dim_date
UNION ALL
SELECT 'fact_flu_weekly', count(*), (SELECT count(*) FROM staged_flu) FROM fact_flu_weekly
UNION ALL
SELECT 'fact_hospital_daily', count(*), (SELECT count(*) FROM staged_hospital)
FROM fact_hospital_daily
