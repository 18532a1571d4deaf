SELECT * FROM raw_hhs
WHERE snapshot_id = (SELECT snapshot_id FROM snapshots WHERE feed = 'hhs' AND age = 1)
