SELECT segment_column AS flag, segment_value::INT AS flag_value, count(*) AS row_count,
       100 * count(*) / (SELECT count(*) FROM loan_book) AS row_pct,
       count(*) FILTER (defaulter = 1) AS default_count, 100 * avg(outcome) AS default_rate_pct
FROM book_segments WHERE regexp_matches(segment_column, '_flag$|data_quality')
GROUP BY segment_column, segment_value
