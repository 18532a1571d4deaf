SELECT feed, snapshot_id, column_name, count(number) AS numbers,
       count(*) FILTER (coalesce(text, '') = '') AS blanks,
       count(*) FILTER (text <> '' AND number IS NULL) AS junk,
       min(number) AS min_value, max(number) AS max_value
FROM (
    SELECT feed, snapshot_id, unnest(stripped[3:]) AS text, unnest(numbers[3:]) AS number,
           unnest(if(feed = 'cdc', ['ili', 'wili', 'num_ili', 'num_patients'],
                     (SELECT wanted[3:] FROM wanted_names))) AS column_name
    FROM parsed_rows WHERE NOT landed
)
GROUP BY ALL
