SELECT *, if(flu_weeks = 0 OR hospital_days = 0, 0,
             greatest(0, least(flu_last, hospital_last) - greatest(flu_first, hospital_first) + 1)
          )::INT AS overlap_days
FROM (
    SELECT state, count(DISTINCT week) AS flu_weeks, min(week) AS flu_first, max(week) AS flu_last,
           count(DISTINCT day) AS hospital_days, min(day) AS hospital_first,
           max(day) AS hospital_last
    FROM (
        SELECT state, week_ending AS week, NULL::DATE AS day FROM flu
        UNION ALL
        SELECT state, NULL, report_date FROM hospital
    )
    GROUP BY state
)
