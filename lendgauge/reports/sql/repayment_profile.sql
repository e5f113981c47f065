SELECT feature, count(value) AS non_null_count, count(*) - count(value) AS missing_count, avg(value) AS mean,
       median(value) AS median, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value,
       avg(value) FILTER (outcome = 1) AS default_mean, avg(value) FILTER (outcome = 0) AS non_default_mean
FROM book_numbers WHERE regexp_matches(feature, 'payment|principal|interest_received|to_amount') GROUP BY feature
