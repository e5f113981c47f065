SELECT scenario AS policy, review_rate_cap::DOUBLE AS review_rate_cap, min_recall::DOUBLE AS min_recall,
       model_name, threshold, cap_relaxed, floor_relaxed, recall, "precision", review_rate, business_cost
FROM operating_points WHERE operational_rank = 1 AND scenario NOT LIKE 'fn%'
