SELECT payload_id, fetched_at::DATE AS run_date,
       json_array_length(document, '$.epidata')::INT AS row_count, sha256(body) AS body_sha256
FROM envelopes WHERE verdict = 'ok'
