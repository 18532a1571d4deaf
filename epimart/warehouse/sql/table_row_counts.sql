SELECT 'dim_source' AS table_name, count(*) AS row_count FROM dim_source
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_flu_weekly', count(*) FROM fact_flu_weekly
UNION ALL SELECT 'fact_hospital_daily', count(*) FROM fact_hospital_daily
