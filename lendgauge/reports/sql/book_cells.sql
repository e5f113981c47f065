-- Every cell of the raw and of the engineered book as text. NaN counts as null, and -0.0 as 0.
WITH cells AS (
    SELECT 'raw' AS stage, *
    FROM (SELECT row_id AS id, defaulter AS label, split AS part, COLUMNS(*)::VARCHAR FROM loan_book)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, label, part))))
    UNION ALL
    SELECT 'cleaned', *
    FROM (
        SELECT row_id AS id, defaulter AS label, split AS part, COLUMNS(*)::VARCHAR
        FROM cleaned_book JOIN engineer_features USING (row_id)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, label, part))))
)
SELECT stage, id, label, part AS split, column_name,
       column_name IN ('loan_category', 'employment_type', 'tier_of_employment', 'industry', 'role', 'work_experience',
                       'gender', 'married', 'home', 'pincode', 'social_profile', 'is_verified')
           OR column_name LIKE '%band' AS is_text,
       CASE WHEN regexp_matches(column_name, '_band|buffer|^high_|^long_|missingness|loan_to_income_missing')
                THEN 'feature'
            WHEN regexp_matches(column_name, '_flag|data_quality|to_amount') THEN 'quality'
            WHEN column_name = 'loan_to_income_ratio' THEN 'ratio' ELSE 'record' END AS origin,
       CASE WHEN is_text THEN cell WHEN cell = '-0.0' THEN '0.0' WHEN cell NOT LIKE '%nan' THEN cell END AS value
FROM cells
WHERE column_name NOT IN ('row_id', 'split', 'reported_at', 'loaded_at')
