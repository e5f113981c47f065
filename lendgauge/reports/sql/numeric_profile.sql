SELECT feature, count(value) AS non_null_count, count(*) - count(value) AS missing_count, avg(value) AS mean,
       median(value) AS median, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value,
       if(min_value = max_value AND non_null_count >= 3, 0, skewness(value)) AS skewness,
       if(min_value = max_value AND non_null_count >= 4, 0, kurtosis(value)) AS kurtosis,
       coalesce(abs(skewness) > 2 AND min_value >= 0, false) AS log_candidate
FROM book_numbers WHERE is_measure GROUP BY feature
