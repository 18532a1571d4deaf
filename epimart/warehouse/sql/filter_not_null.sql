SELECT * FROM flu_reports WHERE week_ending IS NOT NULL AND length(state) <= 10
