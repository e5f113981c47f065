SELECT * EXCLUDE (is_whole_book, report_month) FROM headline_figures WHERE is_whole_book
