SELECT * FROM raw_cdc WHERE snapshot_id IN (SELECT snapshot_id FROM snapshots WHERE feed = 'cdc')
