-- Each record's segment in the seven columns by which the business reads a model.
SELECT row_id, segment_column, coalesce(level, 'Missing') AS segment_value
FROM (SELECT * FROM cleaned_book JOIN engineer_features USING (row_id))
UNPIVOT INCLUDE NULLS (level FOR segment_column IN (
    loan_category, employment_type, home, loan_to_income_band, interest_rate_band, income_band, tenure_band))
