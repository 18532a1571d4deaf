SELECT DISTINCT state AS state_code FROM staged_keys
