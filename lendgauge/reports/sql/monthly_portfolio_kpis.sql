SELECT * EXCLUDE (is_whole_book) FROM headline_figures WHERE report_month IS NOT NULL
