SELECT week_ending,
       max(wili_pct) FILTER (state = 'CA') AS wili_ca,
       max(wili_pct) FILTER (state = 'NY') AS wili_ny,
       max(wili_pct) FILTER (state = 'TX') AS wili_tx,
       max(wili_pct) FILTER (state = 'IL') AS wili_il,
       max(wili_pct) FILTER (state = 'FL') AS wili_fl,
       count(wili_pct) AS states_reporting
FROM illness
GROUP BY week_ending
