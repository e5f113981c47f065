SELECT row_id,
       total_income_pa - amount AS income_to_loan_buffer,
       CASE WHEN amount <= 10000 THEN '<=10K' WHEN amount <= 25000 THEN '10K-25K' WHEN amount <= 50000 THEN '25K-50K'
            WHEN amount <= 100000 THEN '50K-100K' WHEN amount > 100000 THEN '>100K'
            ELSE 'Missing' END AS loan_amount_band,
       CASE WHEN total_income_pa <= 50000 THEN '<=50K' WHEN total_income_pa <= 75000 THEN '50K-75K'
            WHEN total_income_pa <= 100000 THEN '75K-100K' WHEN total_income_pa <= 150000 THEN '100K-150K'
            WHEN total_income_pa > 150000 THEN '>150K' ELSE 'Missing' END AS income_band,
       CASE WHEN interest_rate <= 8 THEN '<=8%' WHEN interest_rate <= 12 THEN '8%-12%'
            WHEN interest_rate <= 16 THEN '12%-16%' WHEN interest_rate <= 20 THEN '16%-20%'
            WHEN interest_rate > 20 THEN '>20%' ELSE 'Missing' END AS interest_rate_band,
       CASE WHEN tenure_years <= 1 THEN '<=1Y' WHEN tenure_years <= 3 THEN '1Y-3Y' WHEN tenure_years <= 5 THEN '3Y-5Y'
            WHEN tenure_years > 5 THEN '>5Y' ELSE 'Missing' END AS tenure_band,
       CASE WHEN loan_to_income_ratio <= 0.1 THEN '<=10%' WHEN loan_to_income_ratio <= 0.25 THEN '10%-25%'
            WHEN loan_to_income_ratio <= 0.5 THEN '25%-50%' WHEN loan_to_income_ratio <= 1 THEN '50%-100%'
            WHEN loan_to_income_ratio > 1 THEN '>100%' ELSE 'Missing' END AS loan_to_income_band,
       if(interest_rate >= 16, 1, 0) AS high_interest_flag,
       if(tenure_years > 5, 1, 0) AS long_tenure_flag,
       if(loan_to_income_ratio > 0.5, 1, 0) AS high_loan_to_income_flag,
       (loan_to_income_ratio IS NULL)::INT AS loan_to_income_missing_flag,
       (loan_to_income_missing_flag + amount_missing_raw_flag + list_sum([*COLUMNS('_missing_flag$')]))::INT
           AS borrower_missingness_flag_count,
       (borrower_missingness_flag_count > 0)::INT AS has_any_missingness_flag
FROM cleaned_book
