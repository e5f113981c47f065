SELECT segment_column, segment_value, count(*) AS row_count, count(*) FILTER (defaulter = 1) AS default_count,
       100 * avg(outcome) AS default_rate_pct,
       avg(outcome) / (SELECT nullif(avg(defaulter), 0) FROM loan_book WHERE defaulter IN (0, 1)) AS default_rate_lift,
       coalesce(sum(amount), 0) AS exposure, avg(amount) AS average_exposure,
       100 * exposure / (SELECT sum(amount) FROM cleaned_book) AS exposure_share_pct,
       exposure * avg(outcome) AS exposure_at_risk,
       row_number() OVER (ORDER BY round(coalesce(sum(amount), 0), 2) DESC, segment_column, segment_value)
           AS exposure_rank,
       count(*) < 100 AS low_sample
FROM book_segments
WHERE segment_column IN ('loan_category', 'employment_type', 'tier_of_employment', 'work_experience', 'home', 'married',
                         'is_verified', 'amount_missing_flag', 'has_core_data_quality_issue',
                         'has_broad_data_quality_issue')
GROUP BY segment_column, segment_value
