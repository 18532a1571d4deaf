WITH names AS (SELECT list_distinct(flatten(list(header))) FROM headers)
SELECT fetched_at::DATE AS run_date, column_name, count(*) AS downloads,
       count(*) FILTER (list_contains(header, column_name)) AS with_column,
       min(list_position(header, column_name))::INT AS min_position,
       max(len(header) + 1 - list_position(list_reverse(header), column_name))::INT AS max_position
FROM (SELECT *, unnest((FROM names)) AS column_name FROM headers)
GROUP BY ALL
