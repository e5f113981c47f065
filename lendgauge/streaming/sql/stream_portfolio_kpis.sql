SELECT date_trunc('month', reported_at)::DATE AS report_month, coalesce(loan_category, 'Missing') AS loan_category,
       count(*) AS row_count, count(*) FILTER (defaulter = 1) AS default_count,
       100 * default_count / count(*) AS default_rate_pct, count(*) - count(amount) AS amount_missing_count,
       coalesce(sum(amount), 0) AS total_exposure, coalesce(sum(amount) FILTER (defaulter = 1), 0) AS defaulted_exposure,
       avg(interest_rate) AS average_interest_rate
FROM cleaned_book WHERE reported_at IS NOT NULL GROUP BY 1, 2
