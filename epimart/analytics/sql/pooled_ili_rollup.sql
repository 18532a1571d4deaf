SELECT if(grouping(parent_state) = 1, 'all', 'state') AS scope, parent_state, week_ending,
       count(*) AS locations, sum(cases)::BIGINT AS ili_cases,
       sum(visits)::BIGINT AS patient_visits,
       100 * sum(cases) / sum(visits) AS ili_pct
FROM (
    SELECT split_part(state, '-', 1) AS parent_state, week_ending, ili_cases AS cases,
           patient_visits AS visits
    FROM flu WHERE patient_visits > 0 AND ili_cases BETWEEN 0 AND patient_visits
)
GROUP BY GROUPING SETS ((parent_state, week_ending), (week_ending))
