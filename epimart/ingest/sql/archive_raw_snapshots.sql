SELECT s.snapshot_id, s.feed, s.run_date, count(r.row_id) AS row_count,
       coalesce(sum(length(r.texts[1])), 0)::BIGINT AS code_chars,
       max(r.row_id) AS last_row_id, s.age = 1 AS is_newest
FROM snapshots s LEFT JOIN raw_rows r USING (feed, snapshot_id)
GROUP BY ALL
