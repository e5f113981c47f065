WITH points AS (
    SELECT feature, value, outcome FROM book_numbers
    WHERE value IS NOT NULL AND outcome IS NOT NULL
      AND feature IN ('amount', 'total_income_pa', 'interest_rate', 'loan_to_income_ratio', 'tenure_years',
                      'delinq_2yrs', 'number_of_loans')
), sorted AS (
    SELECT feature, list(value ORDER BY value) AS x, count(*) - 1 AS last FROM points GROUP BY feature
), cuts AS (
    SELECT feature,
           CASE WHEN feature IN ('delinq_2yrs', 'number_of_loans') THEN [0, 1, 2]
                WHEN list_unique(x) <= 10 THEN list_distinct(x)
                ELSE list_distinct([cut FOR cut IN [
                    x[last * k // 10 + 1] + (x[last * k // 10 + 2] - x[last * k // 10 + 1]) * (last * k % 10 / 10)
                    FOR k IN range(1, 10)] IF cut > x[1] AND cut < x[-1]]) END AS cuts
    FROM sorted WHERE x[1] < x[-1]
)
SELECT feature, (1 + len([cut FOR cut IN cuts IF cut < value]))::INT AS bucket, count(*) AS row_count,
       sum(outcome)::BIGINT AS default_count, 100 * avg(outcome) AS default_rate_pct,
       min(value) AS min_value, max(value) AS max_value, median(value) AS median_value
FROM points JOIN cuts USING (feature) GROUP BY 1, 2
