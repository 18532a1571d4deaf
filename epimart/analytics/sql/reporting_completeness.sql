WITH keyed AS (SELECT * FROM reports WHERE state IS NOT NULL AND full_date IS NOT NULL)
SELECT dataset, full_date, reported, count(*) AS expected,
       100 * reported / count(*) AS completeness_pct
FROM (SELECT dataset, full_date, count(DISTINCT state) AS reported FROM keyed GROUP BY ALL)
JOIN (
    SELECT dataset, state, min(full_date) AS first_date, max(full_date) AS last_date
    FROM keyed GROUP BY ALL
) USING (dataset)
WHERE full_date BETWEEN first_date AND last_date
GROUP BY dataset, full_date, reported
