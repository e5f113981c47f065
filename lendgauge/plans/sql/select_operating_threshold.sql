SELECT v.model_name, operational_rank, threshold, cap_relaxed, floor_relaxed,
       v.recall, v."precision", v.review_rate, v.business_cost,
       t.recall AS test_recall, t."precision" AS test_precision, t.review_rate AS test_review_rate,
       t.business_cost AS test_business_cost
FROM operating_points v
LEFT JOIN threshold_grid t ON t.split = 'test' AND t.model_name = v.model_name AND t.threshold_millis = v.threshold_millis
WHERE scenario = 'balanced_operating_policy'
