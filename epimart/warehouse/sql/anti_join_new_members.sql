SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_id, full_date, min(epiweek) AS epiweek,
       year(full_date)::INT AS year, month(full_date)::INT AS month
FROM staged_keys ANTI JOIN dim_date USING (full_date)
GROUP BY full_date
