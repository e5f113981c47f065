WITH cells AS (
    SELECT model_name, row_id, score, defaulter, (score >= 0.56)::INT AS flagged,
           unnest(['overall', 'loan_category', 'employment_type', 'home', 'loan_to_income_band', 'interest_rate_band',
                   'income_band', 'tenure_band']) AS segment_column
    FROM usable_scores WHERE split = 'test'
), segments AS (
    SELECT model_name, segment_column,
           if(segment_column = 'overall', 'overall', coalesce(segment_value, 'Missing')) AS segment_value,
           count(*) AS row_count, avg(score) AS average_score, avg(defaulter) AS observed_default_rate,
           avg(flagged) AS review_rate, avg(flagged * (1 - defaulter)) AS false_positive_share,
           sum((1 - flagged) * defaulter) / count(*) AS false_negative_share
    FROM cells LEFT JOIN business_segments USING (row_id, segment_column)
    GROUP BY 1, 2, 3 HAVING count(*) >= 100 OR segment_column = 'overall'
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY false_negative_share DESC, segment_column, segment_value) = 1
              AS is_worst
FROM segments
