SELECT state, year(week_ending - INTERVAL 9 MONTH)::INT AS season, count(*) AS weeks,
       avg(wili_pct) FILTER (isfinite(wili_pct)) AS mean_wili,
       max(wili_pct) FILTER (isfinite(wili_pct)) AS peak_wili,
       first(week_ending ORDER BY wili_pct DESC, week_ending) FILTER (isfinite(wili_pct))
           AS peak_week,
       (sum(ili_cases) FILTER (ili_cases >= 0))::BIGINT AS total_cases
FROM flu
GROUP BY ALL
