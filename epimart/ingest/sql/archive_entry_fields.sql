WITH listed AS (
    SELECT fetched_at::DATE AS run_date, unnest(document -> '$.epidata[*]') AS entry
    FROM envelopes WHERE verdict = 'ok'
), sent AS (
    SELECT run_date, field_name, entry ->> field_name AS text,
           regexp_extract(text, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS digits,
           try_cast(digits AS DOUBLE) AS number
    FROM listed, (SELECT DISTINCT unnest(json_keys(entry)) AS field_name FROM listed)
)
SELECT run_date, field_name, count(*) AS entries, count(nullif(text, '')) AS with_value,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value
FROM sent GROUP BY ALL
