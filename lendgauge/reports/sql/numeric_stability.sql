WITH splits AS (
    SELECT feature, coalesce(split, 'Missing') AS split, count(value) AS non_null_count, avg(value) AS mean,
           median(value) AS median, stddev_samp(value) AS std
    FROM book_numbers WHERE is_application GROUP BY 1, 2
)
SELECT s.*, (s.mean - t.mean) / nullif(t.mean, 0) AS mean_relative_change,
       (s.median - t.median) / nullif(t.median, 0) AS median_relative_change,
       CASE WHEN abs(median_relative_change) <= 0.05 THEN 'stable' WHEN abs(median_relative_change) <= 0.1 THEN 'review'
            ELSE 'escalate' END AS stability_status
FROM splits s LEFT JOIN splits t ON t.feature = s.feature AND t.split = 'train'
