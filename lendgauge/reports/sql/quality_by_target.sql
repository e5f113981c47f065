SELECT CASE defaulter WHEN 0 THEN 'Non-default' WHEN 1 THEN 'Default' ELSE coalesce(defaulter::VARCHAR, 'Missing') END
           AS target_label,
       count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS row_pct,
       100 * avg(amount_missing_flag) AS amount_missing_pct, 100 * avg(has_core_data_quality_issue) AS core_issue_pct,
       100 * avg(has_broad_data_quality_issue) AS broad_issue_pct,
       median(amount) AS median_amount, median(total_income_pa) AS median_income
FROM cleaned_book GROUP BY defaulter
