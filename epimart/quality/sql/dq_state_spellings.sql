WITH spellings AS (
    SELECT dataset, state, count(*) AS row_count,
           upper(regexp_replace(state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS code,
           if(code IN ('', 'NA', 'N/A', 'NAN', 'NULL'), NULL, code) AS clean_state
    FROM reports WHERE state IS NOT NULL
    GROUP BY dataset, state
)
SELECT s.dataset, s.state, s.clean_state, s.row_count, coalesce(c.row_count, 0) AS clean_rows
FROM spellings s LEFT JOIN spellings c ON c.dataset = s.dataset AND c.state = s.clean_state
WHERE s.state IS DISTINCT FROM s.clean_state
