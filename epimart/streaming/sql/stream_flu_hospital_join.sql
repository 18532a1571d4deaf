SELECT h.state, report_date, week_ending, bed_utilization_pct, wili_pct
FROM hospital h
JOIN flu f ON f.state = h.state AND week_ending = report_date + (6 - dayofweek(report_date))::INT
