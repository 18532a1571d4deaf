SELECT report_date + (6 - dayofweek(report_date))::INT AS week_ending, count(*) AS state_days,
       sum(inpatient_beds)::BIGINT AS bed_days, sum(inpatient_beds_used)::BIGINT AS used_bed_days,
       100 * sum(inpatient_beds_used) / sum(inpatient_beds) AS utilization_pct
FROM hospital WHERE inpatient_beds > 0 AND inpatient_beds_used IS NOT NULL
GROUP BY ALL
