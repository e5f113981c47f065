SELECT segment_column, segment_value, count(*) AS row_count,
       100 * count(*) / (SELECT count(*) FROM loan_book) AS row_share_pct,
       count(*) FILTER (defaulter = 1) AS default_count, 100 * default_count / count(*) AS default_rate_pct,
       coalesce(sum(amount), 0) AS total_exposure,
       100 * total_exposure / (SELECT sum(amount) FROM cleaned_book) AS exposure_share_pct,
       avg(amount) AS average_exposure, count(*) >= 100 AS meets_min_rows
FROM book_segments
WHERE segment_column IN ('gender', 'married', 'dependents', 'home', 'pincode', 'social_profile', 'is_verified')
GROUP BY segment_column, segment_value
