-- The contributions, each with the column that its model feature reads.
SELECT *, if(feature LIKE 'numeric%', feature[10:], regexp_extract(
           feature, 'loan_category|employment_type|tier_of_employment|work_experience|home|is_verified')) AS raw_feature
FROM tree_attributions
