-- The bucket of each record in each monitored feature, as the training rows define it.
WITH cuts AS (
    SELECT feature,
           list_distinct([cut FOR cut IN [
               x[last * k // q + 1] + (x[last * k // q + 2] - x[last * k // q + 1]) * (last * k % q / q)
               FOR k IN range(1, q)] IF cut > x[1] AND cut < x[-1]]) AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) AS x, count(*) - 1 AS last, least(count(DISTINCT value), 10) AS q
        FROM book_numbers WHERE split = 'train' AND value IS NOT NULL AND is_application GROUP BY feature
    ) WHERE q >= 2
), commonest AS (
    SELECT segment_column, segment_value, true AS is_common FROM book_segments WHERE split = 'train' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY segment_column ORDER BY count(*) DESC, segment_value) <= 50
), buckets AS (
    SELECT split, reported_at, feature, 'numeric' AS feature_type, value IS NULL AS is_null,
           if(value IS NULL, NULL, 1 + len([cut FOR cut IN cuts IF cut < value]))::VARCHAR AS bucket
    FROM book_numbers LEFT JOIN cuts USING (feature) WHERE is_application
    UNION ALL
    SELECT split, reported_at, segment_column, 'categorical', is_null, if(is_common, segment_value, 'Other')
    FROM book_segments LEFT JOIN commonest USING (segment_column, segment_value)
    WHERE segment_column IN ('loan_category', 'employment_type', 'tier_of_employment', 'industry', 'role',
                             'work_experience', 'gender', 'married', 'home', 'pincode', 'social_profile', 'is_verified')
)
SELECT *, [if(split IN ('validation', 'test'), split, NULL), date_trunc('month', reported_at)::DATE::VARCHAR] AS sides
FROM buckets
