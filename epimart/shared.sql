-- Table expressions that the statements in the packages' sql folders share. DuckDB dialect.
WITH
flu AS (
    SELECT * FROM flu_reports
    WHERE state IS NOT NULL AND week_ending IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, week_ending ORDER BY row_id DESC) = 1
),
hospital AS (
    SELECT * FROM hospital_reports
    WHERE state IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, report_date ORDER BY row_id DESC) = 1
),
illness AS (
    SELECT state, week_ending, if(isfinite(wili_pct), wili_pct, NULL) AS wili_pct FROM flu
),
utilization AS (
    SELECT state, report_date,
           report_date + (6 - dayofweek(report_date))::INT AS week_ending,
           if(isfinite(bed_utilization_pct), bed_utilization_pct, NULL) AS pct
    FROM hospital
),
staged_flu AS (SELECT * FROM flu WHERE length(state) <= 10),
staged_hospital AS (SELECT * FROM hospital WHERE length(state) <= 10),
staged_keys AS (
    SELECT state, week_ending AS full_date, epiweek FROM staged_flu
    UNION ALL
    SELECT state, report_date, NULL FROM staged_hospital
),
reports AS (
    SELECT 'flu_weekly' AS dataset, row_id, state, week_ending AS full_date, received_at,
           epiweek::VARCHAR AS period
    FROM flu_reports
    UNION ALL
    SELECT 'hospital_daily', row_id, state, report_date, received_at, report_date::VARCHAR
    FROM hospital_reports
),
report_checks AS (
    SELECT dataset, count(row_id) AS row_count,
           (count(row_id) = 0)::BIGINT AS zero_rows,
           0::BIGINT AS missing_columns,
           count(row_id) - count(full_date) AS invalid_dates,
           (count(full_date) = 0)::BIGINT AS all_dates_invalid,
           count(*) FILTER (copies > 1) AS duplicate_keys,
           count(row_id) - count(state) AS null_state
    FROM (VALUES ('flu_weekly'), ('hospital_daily')) datasets(dataset)
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY dataset, period, state) AS copies FROM reports
    ) USING (dataset)
    GROUP BY dataset
),

flu_star AS (
    SELECT * FROM fact_flu_weekly
    JOIN dim_date USING (date_id)
    JOIN dim_location USING (location_id)
    JOIN dim_source USING (source_id)
),
hospital_star AS (
    SELECT * FROM fact_hospital_daily
    JOIN dim_date USING (date_id)
    JOIN dim_location USING (location_id)
    JOIN dim_source USING (source_id)
),

envelopes AS (
    SELECT *,
           CASE WHEN http_status >= 400 THEN 'http_error'
                WHEN document IS NULL THEN 'malformed'
                WHEN NOT coalesce(json_type(document, '$.result') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                                  AND try_cast(document ->> 'result' AS DOUBLE) = 1, false)
                    THEN 'bad_result'
                WHEN coalesce(json_array_length(document, '$.epidata'), 0) = 0 THEN 'no_rows'
                ELSE 'ok' END AS verdict
    FROM (
        SELECT *, if(http_status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{'),
                     body, NULL)::JSON AS document
        FROM cdc_payloads
    )
),
entries AS (
    SELECT payload_id, fetched_at, entry_no::INT AS entry_no,
           entry ->> 'region' AS region, entry ->> 'epiweek' AS epiweek,
           entry ->> 'ili' AS ili, entry ->> 'wili' AS wili,
           entry ->> 'num_ili' AS num_ili, entry ->> 'num_patients' AS num_patients
    FROM (
        SELECT payload_id, fetched_at, unnest(list) AS entry,
               generate_subscripts(list, 1) AS entry_no
        FROM (SELECT *, document -> '$.epidata[*]' AS list FROM envelopes WHERE verdict = 'ok')
    )
),
download_lines AS (
    SELECT download_id, fetched_at, line_no,
           [if(regexp_full_match(f, '".*"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT download_id, fetched_at, unnest(lines) AS line,
               generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT *, regexp_replace(body, '^\x{FEFF}', '') AS unmarked,
                      [l FOR l IN regexp_split_to_array(unmarked, '\r?\n')
                       IF l <> ''] AS lines
            FROM hhs_downloads WHERE http_status < 400
        )
    )
),
headers AS (SELECT download_id, fetched_at, fields AS header FROM download_lines WHERE line_no = 1),
wanted_names AS (
    SELECT ['state', 'date', 'inpatient_beds', 'inpatient_beds_used',
            'staffed_icu_adult_patients_confirmed_and_suspected_covid',
            'previous_day_admission_adult_covid_confirmed',
            'previous_day_admission_adult_covid_suspected'] AS wanted
),
records AS (
    SELECT download_id, fetched_at, (line_no - 1)::INT AS record_no,
           [nullif(fields[list_position(header, n)], '') FOR n IN wanted] AS texts
    FROM download_lines
    JOIN (SELECT *, (FROM wanted_names) AS wanted FROM headers) USING (download_id, fetched_at)
    WHERE line_no > 1
),

-- Raw rows of all four origins, so that the cleaning rules are stated once. `texts` holds the
-- state, the period and the measures; `row_id` orders the rows of an origin.
raw_rows AS NOT MATERIALIZED (
    SELECT 'cdc' AS feed, false AS landed, snapshot_id, NULL::DATE AS run_date, row_id,
           [region, epiweek, ili, wili, num_ili, num_patients] AS texts
    FROM raw_cdc
    UNION ALL
    SELECT 'hhs', false, snapshot_id, NULL, row_id,
           [state, date, inpatient_beds, inpatient_beds_used,
            staffed_icu_adult_patients_confirmed_and_suspected_covid,
            previous_day_admission_adult_covid_confirmed,
            previous_day_admission_adult_covid_suspected]
    FROM raw_hhs
    UNION ALL
    SELECT 'cdc', true, NULL, fetched_at::DATE,
           row_number() OVER (ORDER BY fetched_at, payload_id, entry_no),
           [region, epiweek, ili, wili, num_ili, num_patients]
    FROM entries
    UNION ALL
    SELECT 'hhs', true, NULL, fetched_at::DATE,
           row_number() OVER (ORDER BY fetched_at, download_id, record_no), texts
    FROM records
),
parsed_rows AS NOT MATERIALIZED (
    SELECT *,
           if(upper(stripped[1]) IN ('', 'NA', 'N/A', 'NAN', 'NULL'), NULL, upper(stripped[1]))
               AS state,
           [if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)
            FOR t IN stripped] AS numbers
    FROM (
        SELECT *, [regexp_replace(t, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR t IN texts]
                      AS stripped
        FROM raw_rows
    )
),
typed_flu AS (
    SELECT landed, snapshot_id, run_date, row_id, texts, state, epiweek,
           if(strftime(saturday, '%G%V') = epiweek::VARCHAR, saturday, NULL) AS week_ending,
           round_even(numbers[3] * 1000, 0) / 1000 AS ili_pct,
           round_even(numbers[4] * 1000, 0) / 1000 AS wili_pct,
           try_cast(round(numbers[5]) AS INT) AS ili_cases,
           try_cast(round(numbers[6]) AS INT) AS patient_visits
    FROM (
        SELECT *,
               if(numbers[2] % 1 = 0 AND numbers[2] BETWEEN 1e5 AND 999999, numbers[2], NULL)::INT
                   AS epiweek,
               date_trunc('week', make_date(epiweek // 100, 1, 4))::DATE + 7 * (epiweek % 100) - 2
                   AS saturday
        FROM parsed_rows WHERE feed = 'cdc'
    )
),
typed_hospital AS (
    SELECT landed, snapshot_id, run_date, row_id, texts, state,
           try_cast(regexp_extract(stripped[2], '^(\d{4}-\d\d-\d\d)($|[T ])', 1) AS DATE)
               AS report_date,
           try_cast(round(numbers[3]) AS INT) AS inpatient_beds,
           try_cast(round(numbers[4]) AS INT) AS inpatient_beds_used,
           round_even(100 * numbers[4] / nullif(numbers[3], 0) * 100, 0) / 100
               AS bed_utilization_pct,
           numbers[5] AS icu_covid_patients,
           try_cast(round(numbers[6]) AS INT) AS covid_admissions,
           numbers[7] AS covid_admissions_suspected
    FROM parsed_rows WHERE feed = 'hhs'
),

-- Curated within each archived snapshot, and within each run of landed responses.
curated_flu AS (
    SELECT * FROM typed_flu WHERE state IS NOT NULL AND week_ending IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY snapshot_id, run_date, state, epiweek)
),
curated_hospital AS (
    SELECT * FROM typed_hospital WHERE state IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY snapshot_id, run_date, state, report_date)
),
snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY modified_at DESC, file_path DESC) AS age
    FROM raw_snapshots WHERE file_path LIKE '%.csv'
),
published_flu AS (
    SELECT c.* EXCLUDE (run_date), s.run_date, s.modified_at, s.age
    FROM curated_flu c JOIN snapshots s USING (snapshot_id) WHERE s.feed = 'cdc'
),
published_hospital AS (
    SELECT c.*, s.age FROM curated_hospital c JOIN snapshots s USING (snapshot_id)
    WHERE s.feed = 'hhs'
),
runs AS (
    SELECT fetched_at::DATE AS run_date FROM cdc_payloads
    UNION
    SELECT fetched_at::DATE FROM hhs_downloads
),
run_rows AS (
    SELECT 'flu_weekly' AS dataset, run_date, state, week_ending AS full_date, epiweek,
           wili_pct AS pct, ili_cases AS part_count, patient_visits AS total_count
    FROM curated_flu WHERE landed
    UNION ALL
    SELECT 'hospital_daily', run_date, state, report_date, NULL,
           bed_utilization_pct, inpatient_beds_used, inpatient_beds
    FROM curated_hospital WHERE landed
)
