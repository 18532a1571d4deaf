SELECT state, report_date, covid_admissions, avg(covid_admissions) OVER baseline AS baseline_mean,
       avg(covid_admissions) OVER baseline
           + 3 * greatest(1, stddev_samp(covid_admissions) OVER baseline) AS threshold
FROM hospital WHERE covid_admissions >= 0
WINDOW baseline AS (
    PARTITION BY state ORDER BY report_date
    RANGE BETWEEN INTERVAL 9 DAY PRECEDING AND INTERVAL 3 DAY PRECEDING
)
QUALIFY count(*) OVER baseline >= 5 AND covid_admissions - threshold > 0.000001
