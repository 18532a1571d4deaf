SELECT full_date, date_id, epiweek, year, month, false AS is_new FROM dim_date
UNION ALL
SELECT full_date, strftime(full_date, '%Y%m%d')::BIGINT, min(epiweek), year(full_date)::INT,
       month(full_date)::INT, true
FROM staged_keys
WHERE full_date NOT IN (SELECT full_date FROM dim_date)
GROUP BY full_date
