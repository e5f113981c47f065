SELECT feature, side AS split, bucket::INT AS bucket, reference_count, comparison_count, psi_contribution
FROM drift_bins WHERE feature_type = 'numeric' AND side IN ('validation', 'test')
