WITH codes AS (
    SELECT unnest(row_ids) AS row_id, feature || '_code' AS name,
           if(train_rows > 0, count(*) FILTER (train_rows > 0) OVER (PARTITION BY feature ORDER BY level) - 1, -1)::INT
               AS code
    FROM training_levels
)
SELECT wide.*,
       coalesce(list_position(['Unknown', 'A', 'B', 'C', 'D', 'E', 'F'], tier_of_employment), 0) - 1 AS tier_order,
       coalesce(list_position(['Unknown', '<1', '1-2', '2-3', '3-5', '5-10', '10+'], work_experience), 0) - 1
           AS experience_order
FROM codes PIVOT (max(code) FOR name IN ('loan_category_code', 'employment_type_code', 'tier_of_employment_code',
                                         'work_experience_code', 'home_code', 'is_verified_code')) wide
JOIN cleaned_book USING (row_id)
