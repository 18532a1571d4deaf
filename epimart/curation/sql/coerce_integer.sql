SELECT texts[5] AS num_ili, ili_cases, count(*) AS row_count
FROM typed_flu WHERE NOT landed
GROUP BY ALL
