SELECT row_id, user_id, record_sequence, loan_category, amount, interest_rate, tenure_years, employment_type,
       tier_of_employment, industry, role, work_experience, total_income_pa, gender, married, dependents, home, pincode,
       social_profile, is_verified, delinq_2yrs, total_payment, received_principal, interest_received, number_of_loans,
       defaulter, loan_to_income_ratio, split, reported_at, loaded_at
FROM cleaned_book
