-- The levels of the encoded text features, with their training rows.
SELECT segment_column AS feature, if(is_null, 'Unknown', segment_value) AS level,
       list_position(['loan_category', 'employment_type', 'tier_of_employment', 'work_experience', 'home', 'is_verified'],
                     segment_column) AS place,
       count(*) FILTER (split = 'train') AS train_rows, list(row_id) AS row_ids
FROM book_segments WHERE place IS NOT NULL GROUP BY 1, 2, 3
