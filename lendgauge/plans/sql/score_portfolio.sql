SELECT row_id, margin, 1 / (1 + exp(-margin)) AS predicted_default_probability,
       predicted_default_probability >= 0.56 AS high_risk
FROM scenario_scores WHERE scenario = ''
