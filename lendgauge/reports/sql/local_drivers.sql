SELECT row_id, predicted_default_probability, high_risk,
       list(feature ORDER BY contribution DESC, feature)[:6] AS raising_features,
       list(feature ORDER BY contribution, feature)[:6] AS lowering_features,
       list_sum(max(contribution, 6)) AS raising_total, list_sum(min(contribution, 6)) AS lowering_total
FROM tree_attributions JOIN score_portfolio USING (row_id) GROUP BY ALL
