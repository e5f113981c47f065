-- The scores that can be evaluated.
SELECT *, predicted_default_probability + 0.0 AS score FROM model_scores
WHERE model_name IS NOT NULL AND defaulter IN (0, 1) AND predicted_default_probability BETWEEN 0 AND 1
