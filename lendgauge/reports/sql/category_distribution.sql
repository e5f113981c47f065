SELECT segment_column AS column_name, segment_value AS category_value, count(*) AS row_count,
       100 * count(*) / (SELECT count(*) FROM loan_book) AS share_pct,
       count(*) FILTER (defaulter = 1) AS default_count, 100 * default_count / count(*) AS default_rate_pct,
       row_number() OVER (PARTITION BY segment_column ORDER BY count(*) DESC, segment_value) AS frequency_rank,
       100 * count(*) < (SELECT count(*) FROM loan_book) AS is_rare
FROM book_segments
WHERE segment_column IN ('loan_category', 'employment_type', 'tier_of_employment', 'industry', 'role', 'work_experience',
                         'gender', 'married', 'home', 'pincode', 'social_profile', 'is_verified')
GROUP BY segment_column, segment_value
