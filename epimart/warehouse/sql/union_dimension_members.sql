SELECT full_date, min(epiweek) AS epiweek FROM staged_keys GROUP BY full_date
