SELECT raw AS epiweek, if(year(sunday + 3) = year(january_4), sunday + 6, NULL) AS week_ending,
       count(*) AS row_count
FROM (
    SELECT texts[2] AS raw, make_date(epiweek // 100, 1, 4) AS january_4,
           january_4 - dayofweek(january_4)::INT + 7 * (epiweek % 100 - 1) AS sunday
    FROM typed_flu WHERE NOT landed
)
GROUP BY ALL
