-- The headline figures of each month and, in one more row, of the whole book.
SELECT grouping(report_month) = 1 AS is_whole_book, report_month, count(*) AS row_count,
       count(*) FILTER (defaulter = 1) AS default_count, count(*) FILTER (defaulter = 0) AS non_default_count,
       100 * default_count / nullif(count(*), 0) AS default_rate_pct,
       100 * avg(amount_missing_flag) AS amount_missing_rate_pct,
       coalesce(sum(amount), 0) AS total_exposure, coalesce(sum(amount) FILTER (defaulter = 1), 0) AS defaulted_exposure,
       100 * defaulted_exposure / sum(amount) AS defaulted_exposure_share_pct,
       avg(amount) AS average_amount, median(amount) AS median_amount, median(total_income_pa) AS median_income,
       avg(interest_rate) AS average_interest_rate, median(loan_to_income_ratio) AS median_loan_to_income_ratio,
       100 * avg(has_core_data_quality_issue) AS core_data_quality_issue_rate_pct,
       100 * avg(has_broad_data_quality_issue) AS broad_data_quality_issue_rate_pct
FROM (SELECT *, date_trunc('month', reported_at)::DATE AS report_month FROM cleaned_book)
GROUP BY ROLLUP (report_month)
