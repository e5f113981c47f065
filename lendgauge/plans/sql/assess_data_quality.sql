WITH numbers AS (
    SELECT tenure_years, dependents, number_of_loans,
           list_filter([COLUMNS('amount|interest|total_|principal')], lambda x: isfinite(x))[1] AS '\0'
    FROM loan_book
), failures AS (
    SELECT amount IS NULL AS amount_missing,
           amount <= 0 AS amount_non_positive,
           tenure_years <= 0 AS tenure_years_non_positive,
           total_income_pa <= 0 AS income_non_positive,
           interest_rate <= 0 OR interest_rate > 100 AS interest_rate_outside_0_to_100,
           dependents < 0 AS dependents_negative,
           total_payment < 0 AS total_payment_negative,
           received_principal < 0 AS received_principal_negative,
           interest_received < 0 AS interest_received_negative,
           number_of_loans < 0 AS number_of_loans_negative,
           received_principal > amount AS received_principal_greater_than_amount_when_amount_present,
           total_payment < received_principal AS total_payment_less_than_received_principal
    FROM numbers
)
SELECT check_name, count(*) FILTER (fails) AS failed_row_count, 100 * failed_row_count / count(*) AS failed_row_pct,
       if(failed_row_count > 0, 'Fail', 'Pass') AS status
FROM failures UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(*)))
GROUP BY check_name
