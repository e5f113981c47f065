SELECT user_id, record_sequence, row_id, loaded_at, predicted_default_probability, amount
FROM cleaned_book JOIN score_portfolio USING (row_id)
WHERE user_id IS NOT NULL AND record_sequence IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, record_sequence ORDER BY loaded_at DESC, row_id DESC) = 1 AND high_risk
