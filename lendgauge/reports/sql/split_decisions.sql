-- The child that each record goes to at each split of the saved model.
WITH records AS (
    SELECT row_id, scenario, split,
           MAP {'amount': amount, 'interest_rate': interest_rate, 'tenure_years': tenure_years,
                'total_income_pa': total_income_pa, 'dependents': dependents, 'delinq_2yrs': delinq_2yrs,
                'number_of_loans': number_of_loans, 'loan_to_income_ratio': loan_to_income_ratio} AS numbers,
           ['loan_category_' || loan_category, 'employment_type_' || employment_type, 'home_' || home,
            'tier_of_employment_' || tier_of_employment, 'work_experience_' || work_experience,
            'is_verified_' || is_verified] AS levels
    FROM scenario_records
), inputs AS (
    SELECT row_id, scenario, split, feature,
           if(feature LIKE 'numeric%', numbers[feature[10:]], list_contains(levels, feature[14:])::INT) AS value
    FROM records, (SELECT DISTINCT feature FROM tree_nodes WHERE NOT is_leaf)
)
SELECT row_id, scenario, split, tree_id, node_number,
       2 * node_number + if(coalesce(value < threshold, missing_left), 0, 1) AS child
FROM inputs JOIN tree_nodes USING (feature)
