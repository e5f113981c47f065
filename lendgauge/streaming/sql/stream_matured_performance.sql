SELECT model_name, score_month, count(*) AS score_count, count(defaulter) AS matured_count,
       count(*) FILTER (defaulter = 1 AND score >= 0.56) AS true_positive,
       count(*) FILTER (defaulter = 0 AND score >= 0.56) AS false_positive,
       count(*) FILTER (defaulter = 1 AND score < 0.56) AS false_negative,
       avg(defaulter) AS realised_default_rate, avg((score >= 0.56)::INT) FILTER (defaulter = 1) AS recall,
       avg(defaulter) FILTER (score >= 0.56) AS "precision"
FROM distinct_scores LEFT JOIN latest_outcomes USING (user_id, record_sequence)
WHERE score_month IS NOT NULL GROUP BY ALL
