SELECT payload_id, entry_no, fetched_at::DATE AS run_date, region,
       n[1] AS epiweek, n[2] AS ili, n[3] AS wili, n[4] AS num_ili, n[5] AS num_patients
FROM (
    SELECT *, [if(regexp_full_match(t, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                  AND isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)
               FOR t IN [epiweek, ili, wili, num_ili, num_patients]] AS n
    FROM entries
)
