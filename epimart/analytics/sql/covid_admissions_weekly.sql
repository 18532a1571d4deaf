SELECT state, report_date + (5 - dayofweek(report_date - 1))::INT AS week_ending,
       count(*) FILTER (covid_admissions >= 0) AS days_reported,
       (sum(covid_admissions) FILTER (covid_admissions >= 0))::BIGINT AS confirmed,
       sum(covid_admissions_suspected)
           FILTER (isfinite(covid_admissions_suspected) AND covid_admissions_suspected >= 0)
           AS suspected
FROM hospital
GROUP BY ALL
