WITH checks(feed, column_name, place) AS (
    VALUES ('cdc', 'region', 1), ('cdc', 'num_ili', 5), ('cdc', 'num_patients', 6),
           ('hhs', 'state', 1), ('hhs', 'inpatient_beds', 3), ('hhs', 'inpatient_beds_used', 4)
)
SELECT 'raw_' || feed AS table_name, column_name,
       count(*) FILTER (if(place = 1, length(stripped[1]) > 10,
                           round(numbers[place]) NOT BETWEEN -2147483648 AND 2147483647))
           AS violations,
       violations = 0 AS passed
FROM checks LEFT JOIN (FROM parsed_rows WHERE NOT landed) USING (feed)
GROUP BY feed, column_name
