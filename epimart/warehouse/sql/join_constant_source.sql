SELECT * EXCLUDE (row_id, received_at), row_id,
       (SELECT source_id FROM dim_source WHERE source_code = 'cdc_fluview') AS source_id
FROM staged_flu
