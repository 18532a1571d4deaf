SELECT date_id, full_date, strftime(full_date, '%G%V')::INT AS epiweek,
       count(flu_fact_id) AS flu_facts, count(DISTINCT location_id) AS locations
FROM dim_date d LEFT JOIN fact_flu_weekly USING (date_id)
WHERE d.epiweek IS NULL AND dayname(full_date) = 'Saturday'
GROUP BY date_id, full_date
