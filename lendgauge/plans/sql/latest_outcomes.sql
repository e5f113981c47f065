-- The latest valid servicing report on each record.
SELECT * FROM outcome_updates
WHERE user_id IS NOT NULL AND record_sequence IS NOT NULL AND observed_at IS NOT NULL AND defaulter IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY user_id, record_sequence ORDER BY observed_at DESC, update_id DESC) = 1
