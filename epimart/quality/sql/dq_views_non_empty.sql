SELECT 'analytics.flu_weekly' AS target, count(*) AS row_count, count(*) > 0 AS passed FROM flu_star
UNION ALL
SELECT 'analytics.hospital_daily', count(*), count(*) > 0 FROM hospital_star
