SELECT scenario AS scenario_name, false_negative_cost::DOUBLE AS false_negative_cost,
       false_positive_cost::DOUBLE AS false_positive_cost,
       model_name, threshold, cap_relaxed, floor_relaxed, recall, "precision", review_rate, business_cost
FROM operating_points WHERE operational_rank = 1 AND scenario LIKE 'fn%'
