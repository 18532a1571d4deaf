SELECT texts[1] AS region, state, count(*) AS row_count FROM typed_flu WHERE NOT landed GROUP BY ALL
