SELECT payload_id, verdict, document ->> 'message' AS message,
       if(document IS NULL, NULL, coalesce(json_array_length(document, '$.epidata'), 0))::INT
           AS entries
FROM envelopes
