SELECT download_id, record_no, fetched_at::DATE AS run_date, texts[1] AS state,
       texts[2] AS date_text, texts[3] AS beds_text, texts[4] AS used_text, texts[5] AS icu_text,
       texts[6] AS confirmed_text, texts[7] AS suspected_text
FROM records
