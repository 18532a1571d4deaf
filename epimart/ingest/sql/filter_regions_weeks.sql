SELECT row_id, snapshot_id, lower(stripped[1]) AS region, numbers[2]::INT AS epiweek,
       texts[3] AS ili, texts[4] AS wili, texts[5] AS num_ili, texts[6] AS num_patients
FROM parsed_rows
WHERE feed = 'cdc' AND NOT landed
  AND lower(stripped[1]) IN ('ca', 'ny', 'tx', 'il', 'fl')
  AND numbers[2] % 1 = 0 AND numbers[2] BETWEEN 202448 AND 202518
