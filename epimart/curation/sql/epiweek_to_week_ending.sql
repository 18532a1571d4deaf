SELECT texts[2] AS epiweek, week_ending, count(*) AS row_count
FROM typed_flu WHERE NOT landed
GROUP BY ALL
