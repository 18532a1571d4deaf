SELECT i.*, i.wili_pct - w.wili_pct AS week_change, i.wili_pct - y.wili_pct AS year_change
FROM illness i
LEFT JOIN illness w ON w.state = i.state AND w.week_ending = i.week_ending - 7
LEFT JOIN illness y ON y.state = i.state AND y.week_ending = i.week_ending - 364
