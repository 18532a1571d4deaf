SELECT CASE WHEN grouping(year) = 1 THEN 'source' WHEN grouping(month) = 1 THEN 'year'
            WHEN grouping(state_code) = 1 THEN 'month' ELSE 'state' END AS grain,
       source_code, year, month, state_code AS state, count(*) AS facts,
       avg(bed_utilization_pct) FILTER (isfinite(bed_utilization_pct)) AS avg_utilization,
       100 * sum(inpatient_beds_used) FILTER (inpatient_beds > 0)
           / sum(inpatient_beds) FILTER (inpatient_beds > 0 AND inpatient_beds_used IS NOT NULL)
           AS pooled_utilization
FROM hospital_star
GROUP BY source_code, ROLLUP (year, month, state_code)
