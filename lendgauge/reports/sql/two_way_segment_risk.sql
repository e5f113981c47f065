SELECT feature_1, feature_2, a.segment_value AS feature_1_value, b.segment_value AS feature_2_value,
       count(*) AS row_count, count(*) FILTER (a.defaulter = 1) AS default_count,
       100 * avg(a.outcome) AS default_rate_pct, coalesce(sum(a.amount), 0) AS total_exposure
FROM (VALUES ('loan_category', 'employment_type'), ('loan_category', 'home'), ('employment_type', 'tier_of_employment'),
             ('loan_category', 'amount_missing_flag'), ('home', 'has_core_data_quality_issue')
     ) pairs(feature_1, feature_2)
JOIN book_segments a ON a.segment_column = feature_1
JOIN book_segments b ON b.segment_column = feature_2 AND b.row_id = a.row_id
GROUP BY ALL HAVING count(*) >= 100
