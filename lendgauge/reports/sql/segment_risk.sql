SELECT segment_column, segment_value, count(*) AS row_count, count(*) FILTER (defaulter = 1) AS default_count,
       100 * sum(outcome) / count(outcome) AS default_rate_pct,
       100 * count(*) / (SELECT count(*) FROM loan_book) AS portfolio_share_pct,
       coalesce(sum(amount), 0) AS exposure,
       100 * exposure / (SELECT sum(amount) FROM cleaned_book) AS exposure_share_pct,
       median(amount) AS median_amount, median(total_income_pa) AS median_income,
       median(interest_rate) AS median_interest_rate, median(loan_to_income_ratio) AS median_loan_to_income_ratio
FROM book_segments
WHERE segment_column IN ('loan_category', 'employment_type', 'tier_of_employment', 'work_experience', 'home', 'married',
                         'is_verified', 'amount_missing_flag', 'has_core_data_quality_issue',
                         'has_broad_data_quality_issue')
GROUP BY segment_column, segment_value HAVING count(*) >= 100
