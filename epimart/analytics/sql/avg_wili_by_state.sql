SELECT state, sign(total) * ((abs(total) + 5 * weeks) // (10 * weeks)) / 100 AS avg_wili, weeks
FROM (
    SELECT state, sum(round(wili_pct * 1000)::HUGEINT) AS total, count(wili_pct) AS weeks
    FROM illness GROUP BY state
)
ORDER BY avg_wili DESC NULLS LAST
