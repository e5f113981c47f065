-- Each score with a model and a valid probability, once.
SELECT DISTINCT score_id, user_id, record_sequence, split, model_name, predicted_default_probability + 0.0 AS score,
       date_trunc('month', scored_at)::DATE AS score_month
FROM model_scores WHERE model_name IS NOT NULL AND predicted_default_probability BETWEEN 0 AND 1
