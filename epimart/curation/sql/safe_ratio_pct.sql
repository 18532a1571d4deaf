SELECT texts[4] AS inpatient_beds_used, texts[3] AS inpatient_beds, bed_utilization_pct,
       count(*) AS row_count
FROM typed_hospital WHERE NOT landed
GROUP BY ALL
