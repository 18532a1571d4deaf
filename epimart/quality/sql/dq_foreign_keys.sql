WITH facts AS (
    SELECT 'fact_flu_weekly' AS table_name, date_id, location_id, source_id, true AS is_fact
    FROM fact_flu_weekly
    UNION ALL SELECT 'fact_hospital_daily', date_id, location_id, source_id, true
    FROM fact_hospital_daily
    UNION ALL SELECT unnest(['fact_flu_weekly', 'fact_hospital_daily']), NULL, NULL, NULL, false
),
pointers AS (
    SELECT table_name, is_fact, 'date_id' AS column_name, date_id AS id,
           date_id NOT IN (SELECT date_id FROM dim_date) AS dangling
    FROM facts
    UNION ALL
    SELECT table_name, is_fact, 'location_id', location_id,
           location_id NOT IN (SELECT location_id FROM dim_location)
    FROM facts
    UNION ALL
    SELECT table_name, is_fact, 'source_id', source_id,
           source_id NOT IN (SELECT source_id FROM dim_source)
    FROM facts
)
SELECT table_name, column_name, count(id) FILTER (dangling) AS violations,
       count(DISTINCT id) FILTER (dangling) AS missing_ids,
       count(*) FILTER (is_fact AND id IS NULL) AS null_keys, violations = 0 AS passed
FROM pointers
GROUP BY table_name, column_name
