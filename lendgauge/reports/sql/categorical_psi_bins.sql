SELECT feature, side AS split, bucket, reference_count, comparison_count, psi_contribution
FROM drift_bins WHERE feature_type = 'categorical' AND side IN ('validation', 'test')
