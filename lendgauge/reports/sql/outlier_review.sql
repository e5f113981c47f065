WITH fences AS (
    SELECT feature, count(value) AS non_null_count,
           quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.75) AS q3, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM book_numbers WHERE is_measure AND value IS NOT NULL GROUP BY feature
)
SELECT fences.*, count(*) FILTER (value < lower_bound) AS below_count, count(*) FILTER (value > upper_bound) AS above_count,
       100 * count(*) FILTER (value NOT BETWEEN lower_bound AND upper_bound) / count(value) AS iqr_outlier_pct,
       count(*) FILTER (value > p99) AS above_p99_count
FROM fences JOIN book_numbers USING (feature) GROUP BY ALL
