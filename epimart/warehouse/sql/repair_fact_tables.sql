WITH facts AS (
    SELECT 'fact_flu_weekly' AS table_name, flu_fact_id AS fact_id,
           date_id, location_id, source_id, count(*) AS copies
    FROM fact_flu_weekly GROUP BY ALL
    UNION ALL
    SELECT 'fact_hospital_daily', hospital_fact_id, date_id, location_id, source_id, count(*)
    FROM fact_hospital_daily GROUP BY ALL
), judged AS (
    SELECT *,
           CASE WHEN date_id IS NULL OR location_id IS NULL OR source_id IS NULL THEN 'null_key'
                WHEN date_id NOT IN (SELECT date_id FROM dim_date)
                  OR location_id NOT IN (SELECT location_id FROM dim_location)
                  OR source_id NOT IN (SELECT source_id FROM dim_source) THEN 'unknown_key'
                WHEN fact_id < max(fact_id)
                     OVER (PARTITION BY table_name, date_id, location_id, source_id)
                    THEN 'superseded'
                ELSE 'kept' END AS verdict
    FROM facts
)
SELECT table_name, fact_id, verdict, (verdict = 'kept')::BIGINT AS kept_rows,
       copies - kept_rows AS quarantined_rows
FROM judged
