WITH booked AS (
    SELECT * FROM loan_book WHERE user_id IS NOT NULL AND record_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, record_sequence ORDER BY loaded_at DESC, row_id DESC) = 1
), winners AS (
    SELECT latest_outcomes.*, if(row_id IS NULL, 'inserted', 'updated') AS change_type
    FROM latest_outcomes LEFT JOIN booked USING (user_id, record_sequence)
    UNION ALL BY NAME
    SELECT *, 'kept' AS change_type FROM booked ANTI JOIN latest_outcomes USING (user_id, record_sequence)
)
SELECT user_id, record_sequence, defaulter,
       if(isfinite(total_payment), total_payment, NULL) AS total_payment,
       if(isfinite(received_principal), received_principal, NULL) AS received_principal,
       if(isfinite(interest_received), interest_received, NULL) AS interest_received,
       observed_at, change_type
FROM winners
