WITH filled AS (
    SELECT row_id, split, feature,
           coalesce(value, median(value) FILTER (split = 'train') OVER (PARTITION BY feature)) AS value
    FROM book_numbers WHERE is_application
), bounds AS (
    SELECT feature, quantile_cont(value, 0.01) AS low, quantile_cont(value, 0.99) AS high
    FROM filled WHERE split = 'train' GROUP BY feature
), clipped AS (
    SELECT row_id, split, feature, if(low IS NULL, NULL, least(greatest(value, low), high)) AS value, low = high AS constant
    FROM filled LEFT JOIN bounds USING (feature)
), scaled AS (
    SELECT row_id, split, feature,
           (value - avg(value) FILTER (split = 'train') OVER (PARTITION BY feature))
           / if(constant, 1, stddev_pop(value) FILTER (split = 'train') OVER (PARTITION BY feature)) AS value
    FROM clipped
)
SELECT * FROM scaled PIVOT (max(value) FOR feature IN (
    'amount', 'interest_rate', 'tenure_years', 'total_income_pa', 'dependents', 'loan_to_income_ratio'))
