WITH counts AS (
    SELECT count(*) - count(user_id) AS user_id_missing_count,
           count(*) - count(record_sequence) AS record_sequence_missing_count,
           count(*) - count(DISTINCT [user_id, record_sequence]) AS record_key_duplicate_count,
           count(*) FILTER (amount <= 0) AS amount_non_positive,
           count(*) FILTER (tenure_years <= 0) AS tenure_years_non_positive,
           count(*) FILTER (total_income_pa <= 0) AS income_non_positive,
           count(*) FILTER (interest_rate NOT BETWEEN 0 AND 100) AS interest_rate_outside_0_100,
           count(*) FILTER (loan_to_income_ratio > 20) AS extreme_loan_to_income_gt_20,
           count(*) FILTER (received_principal > amount) AS principal_exceeds_amount,
           count(*) - count(defaulter) AS target_missing,
           count(*) FILTER (defaulter NOT IN (0, 1)) AS target_not_binary
    FROM cleaned_book
), checks AS (
    SELECT if(check_name LIKE '%count', 'record_key_checks', 'logical_quality_checks') AS check_group, *
    FROM counts UNPIVOT (failed_count FOR check_name IN (COLUMNS(*)))
)
SELECT *, failed_count = 0 AS passed, max(failed_count) OVER (PARTITION BY check_group) = 0 AS group_passed
FROM checks
