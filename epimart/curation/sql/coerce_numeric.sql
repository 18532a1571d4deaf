SELECT texts[3] AS inpatient_beds, numbers[3] AS number, count(*) AS row_count
FROM parsed_rows WHERE feed = 'hhs' AND NOT landed
GROUP BY ALL
