-- The loan book after cleaning, with its quality flags.
WITH trimmed AS (
    SELECT * EXCLUDE (
               loan_category, employment_type, tier_of_employment, industry, role, work_experience, gender, married,
               home, pincode, social_profile, is_verified,
               amount, interest_rate, total_income_pa, total_payment, received_principal, interest_received),
           regexp_replace(
               COLUMNS(['loan_category', 'employment_type', 'tier_of_employment', 'industry', 'role', 'work_experience',
                        'gender', 'married', 'home', 'pincode', 'social_profile', 'is_verified']),
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
           .regexp_replace('^(nan|null|na|n/a|<na>|none|unknown\?)$', '', 'i').nullif('') AS '\0',
           list_filter(
               [COLUMNS(['amount', 'interest_rate', 'total_income_pa', 'total_payment', 'received_principal',
                         'interest_received'])],
               lambda x: isfinite(x))[1] AS '\0'
    FROM loan_book
), repaired AS (
    SELECT * REPLACE (
               CASE WHEN amount > 0 THEN amount END AS amount,
               nullif(industry, '0') AS industry,
               nullif(work_experience, '0') AS work_experience,
               if(employment_type IN ('Self - Employeed', 'Self-Employeed', 'Self Employed', 'Self-employed'),
                  'Self-Employed', employment_type) AS employment_type,
               CASE lower(home) WHEN 'mortgage' THEN 'Mortgage' WHEN 'rent' THEN 'Rent' WHEN 'own' THEN 'Own'
                                WHEN 'other' THEN 'Other/None' ELSE lower(home) END AS home,
               array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(gender, '\pL+|\PL')],
                               '') AS gender,
               CASE is_verified WHEN 'verified' THEN 'Verified' WHEN 'source verified' THEN 'Source Verified'
                                WHEN 'not verified' THEN 'Not Verified' ELSE is_verified END AS is_verified,
               CASE WHEN lower(married) IN ('yes', 'y', 'true', '1') THEN 'Yes'
                    WHEN lower(married) IN ('no', 'n', 'false', '0') THEN 'No' END AS married,
               CASE WHEN lower(social_profile) IN ('yes', 'y', 'true', '1') THEN 'Yes'
                    WHEN lower(social_profile) IN ('no', 'n', 'false', '0') THEN 'No' END AS social_profile),
           (amount IS NULL)::INT AS amount_missing_raw_flag,
           if(amount <= 0, 1, 0) AS amount_non_positive_flag,
           if(industry = '0', 1, 0) AS industry_placeholder_zero_flag,
           if(work_experience = '0', 1, 0) AS work_experience_placeholder_zero_flag
    FROM trimmed
)
SELECT * REPLACE (
           coalesce(employment_type, 'Unknown') AS employment_type,
           coalesce(tier_of_employment, 'Unknown') AS tier_of_employment,
           coalesce(industry, 'Unknown') AS industry,
           coalesce(work_experience, 'Unknown') AS work_experience,
           coalesce(married, 'Unknown') AS married,
           coalesce(social_profile, 'Unknown') AS social_profile,
           coalesce(is_verified, 'Unknown') AS is_verified),
       CASE WHEN total_income_pa > 0 THEN amount / total_income_pa END AS loan_to_income_ratio,
       (amount IS NULL)::INT AS amount_missing_flag,
       (employment_type IS NULL)::INT AS employment_type_missing_flag,
       (tier_of_employment IS NULL)::INT AS tier_of_employment_missing_flag,
       (industry IS NULL)::INT AS industry_missing_flag,
       (work_experience IS NULL)::INT AS work_experience_missing_flag,
       (married IS NULL)::INT AS married_missing_flag,
       (social_profile IS NULL)::INT AS social_profile_missing_flag,
       (is_verified IS NULL)::INT AS is_verified_missing_flag,
       (total_income_pa IS NULL)::INT AS total_income_pa_missing_flag,
       total_payment / amount AS payment_to_amount_ratio,
       received_principal / amount AS principal_to_amount_ratio,
       interest_received / amount AS interest_to_amount_ratio,
       if(received_principal > amount, 1, 0) AS principal_exceeds_amount_flag,
       principal_exceeds_amount_flag + amount_missing_raw_flag + amount_non_positive_flag
           AS core_data_quality_issue_count,
       (core_data_quality_issue_count > 0)::INT AS has_core_data_quality_issue,
       core_data_quality_issue_count + industry_placeholder_zero_flag + work_experience_placeholder_zero_flag
           AS broad_data_quality_issue_count,
       (broad_data_quality_issue_count > 0)::INT AS has_broad_data_quality_issue
FROM repaired
