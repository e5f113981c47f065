SELECT row_id,
       ln(1 + if(amount < 0, 0, amount)) AS amount_log1p,
       ln(1 + if(total_income_pa < 0, 0, total_income_pa)) AS total_income_pa_log1p,
       ln(1 + loan_to_income_ratio) AS loan_to_income_ratio_log1p,
       interest_rate * loan_to_income_ratio AS interest_rate_x_lti,
       if(delinq_2yrs > 0, 1, 0) AS has_prior_delinquency_flag,
       if(number_of_loans > 0, 1, 0) AS has_existing_loans_flag,
       if(number_of_loans > 1, 1, 0) AS multiple_loans_flag,
       if(loan_to_income_ratio >= 4, 1, 0) AS very_high_loan_to_income_flag,
       if(high IS NULL, NULL, if(amount >= high, 1, 0)) AS high_amount_flag,
       if(low IS NULL, NULL, if(total_income_pa <= low, 1, 0)) AS low_income_flag,
       CASE WHEN amount <= 25000 THEN '<=25K' WHEN amount <= 50000 THEN '25K-50K' WHEN amount <= 100000 THEN '50K-100K'
            WHEN amount <= 250000 THEN '100K-250K' WHEN amount > 250000 THEN '>250K' ELSE 'Missing' END AS amount_band,
       CASE WHEN total_income_pa <= 40000 THEN '<=40K' WHEN total_income_pa <= 60000 THEN '40K-60K'
            WHEN total_income_pa <= 90000 THEN '60K-90K' WHEN total_income_pa <= 120000 THEN '90K-120K'
            WHEN total_income_pa > 120000 THEN '>120K' ELSE 'Missing' END AS income_band,
       CASE WHEN loan_to_income_ratio <= 0.5 THEN '<=0.5' WHEN loan_to_income_ratio <= 1 THEN '0.5-1.0'
            WHEN loan_to_income_ratio <= 2 THEN '1.0-2.0' WHEN loan_to_income_ratio <= 4 THEN '2.0-4.0'
            WHEN loan_to_income_ratio > 4 THEN '>4.0' ELSE 'Missing' END AS loan_to_income_band,
       CASE WHEN interest_rate <= 8 THEN '<=8%' WHEN interest_rate <= 12 THEN '8%-12%'
            WHEN interest_rate <= 16 THEN '12%-16%' WHEN interest_rate > 16 THEN '>16%'
            ELSE 'Missing' END AS interest_rate_band,
       CASE WHEN dependents <= 0 THEN '0' WHEN dependents <= 2 THEN '1-2' WHEN dependents > 2 THEN '3+'
            ELSE 'Missing' END AS dependents_band
FROM cleaned_book, (
    SELECT quantile_cont(amount, 0.75) AS high, quantile_cont(total_income_pa, 0.25) AS low
    FROM cleaned_book WHERE split = 'train'
)
