SELECT column_name AS feature,
       CASE WHEN column_name = 'defaulter' THEN 'exclude_from_features'
            WHEN column_name IN ('user_id', 'record_sequence') THEN 'exclude_from_model'
            WHEN regexp_matches(column_name, 'payment|principal|interest_received|interest_to')
                 OR column_name IN ('gender', 'pincode', 'social_profile', 'married', 'industry', 'role')
                THEN 'exclude_from_baseline'
            WHEN column_name IN ('delinq_2yrs', 'number_of_loans') THEN 'review_before_modelling'
            WHEN column_name IN ('dependents', 'home', 'is_verified') THEN 'include_with_monitoring'
            ELSE 'include_in_baseline' END AS policy,
       CASE WHEN policy NOT LIKE 'include%' THEN NULL
            WHEN column_name IN ('tier_of_employment', 'work_experience') OR column_name LIKE '%band' THEN 'ordinal'
            WHEN is_text THEN 'nominal'
            WHEN count(*) FILTER (TRY_CAST(value AS DOUBLE) NOT IN (0, 1)) = 0 THEN 'binary'
            ELSE 'continuous' END AS preprocessing_group,
       count(*) - count(value) AS missing_count, count(DISTINCT value) AS unique_values
FROM book_cells WHERE stage = 'cleaned' GROUP BY column_name, is_text
