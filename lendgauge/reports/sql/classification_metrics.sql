SELECT * EXCLUDE (threshold_millis) REPLACE (true_negative / nullif(true_negative + false_positive, 0) AS specificity)
FROM threshold_grid WHERE threshold_millis = 500
