SELECT texts[4] AS wili, wili_pct, count(*) AS row_count
FROM typed_flu WHERE NOT landed
GROUP BY ALL
