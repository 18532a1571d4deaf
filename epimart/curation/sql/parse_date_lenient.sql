SELECT texts[2] AS date, report_date, count(*) AS row_count
FROM typed_hospital WHERE NOT landed
GROUP BY ALL
