WITH keys AS (
    SELECT 'dim_source' AS table_name, source_id AS id, source_code AS natural_key,
           source_name IS NULL AS other_null
    FROM dim_source
    UNION ALL SELECT 'dim_location', location_id, state_code, false FROM dim_location
    UNION ALL SELECT 'dim_date', date_id, full_date::VARCHAR, false FROM dim_date
    UNION ALL
    SELECT 'fact_flu_weekly', flu_fact_id, date_id || ' ' || location_id || ' ' || source_id, false
    FROM fact_flu_weekly
    UNION ALL
    SELECT 'fact_hospital_daily', hospital_fact_id,
           date_id || ' ' || location_id || ' ' || source_id, false
    FROM fact_hospital_daily
),
counts AS (
    SELECT table_name,
           count(*) FILTER (same_id > 1) AS primary_key,
           count(*) FILTER (same_key > 1) AS "unique",
           count(other_null) FILTER (id IS NULL OR natural_key IS NULL OR other_null) AS not_null
    FROM unnest(['dim_source', 'dim_location', 'dim_date',
                 'fact_flu_weekly', 'fact_hospital_daily'])
        AS names(table_name)
    LEFT JOIN (
        SELECT *, count(id) OVER (PARTITION BY table_name, id) AS same_id,
               count(natural_key) OVER (PARTITION BY table_name, natural_key) AS same_key
        FROM keys
    ) USING (table_name)
    GROUP BY table_name
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON primary_key, "unique", not_null INTO NAME check_name VALUE violations)
