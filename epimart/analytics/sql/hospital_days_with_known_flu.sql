SELECT h.state, h.report_date, h.bed_utilization_pct, f.week_ending AS flu_week, f.wili_pct
FROM hospital h
LEFT JOIN (FROM flu_reports WHERE week_ending IS NOT NULL AND isfinite(wili_pct)) f
    ON f.state = h.state AND f.received_at::DATE <= h.report_date
QUALIFY row_number() OVER (PARTITION BY h.row_id ORDER BY f.week_ending DESC, f.row_id DESC) = 1
