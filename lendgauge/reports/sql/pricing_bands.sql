WITH points AS (
    SELECT * FROM book_numbers
    WHERE value IS NOT NULL AND feature IN ('interest_rate', 'loan_to_income_ratio', 'amount', 'total_income_pa')
), cuts AS (
    SELECT feature,
           list_distinct([cut FOR cut IN [
               x[last * k // 10 + 1] + (x[last * k // 10 + 2] - x[last * k // 10 + 1]) * (last * k % 10 / 10)
               FOR k IN range(1, 10)] IF cut > x[1] AND cut < x[-1]]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS x, count(*) - 1 AS last FROM points GROUP BY feature)
)
SELECT feature, (1 + len([cut FOR cut IN cuts IF cut < value]))::INT AS band, count(*) AS row_count,
       min(value) AS feature_min, max(value) AS feature_max, avg(value) AS feature_mean,
       100 * avg(outcome) AS default_rate_pct, coalesce(sum(amount), 0) AS exposure,
       100 * exposure / (SELECT sum(amount) FROM cleaned_book) AS exposure_share_pct,
       coalesce(sum(interest_received), 0) AS interest_received, avg(interest_received) AS avg_interest_received
FROM points JOIN cuts USING (feature) GROUP BY 1, 2
