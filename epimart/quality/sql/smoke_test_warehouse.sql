SELECT 'curated.' || dataset AS target, row_count,
       zero_rows + invalid_dates + duplicate_keys + null_state = 0 AS passed
FROM report_checks
UNION ALL
SELECT 'analytics.flu_weekly', count(*), count(*) > 0 FROM flu_star
UNION ALL
SELECT 'analytics.hospital_daily', count(*), count(*) > 0 FROM hospital_star
