SELECT * EXCLUDE (row_count) RENAME (side AS split) FROM drift_summary WHERE side IN ('validation', 'test')
