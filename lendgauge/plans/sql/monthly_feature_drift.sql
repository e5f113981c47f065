SELECT side::DATE AS report_month, * EXCLUDE (side) FROM drift_summary WHERE side NOT IN ('validation', 'test')
