SELECT raw_feature, count(*)::INT AS feature_count, sum(mean_abs_contribution) AS mean_abs_contribution,
       sum(mean_contribution) AS mean_contribution, avg(positive_share) AS positive_share,
       row_number() OVER (ORDER BY sum(mean_abs_contribution) DESC, raw_feature)::INT AS importance_rank
FROM model_input_importance GROUP BY raw_feature
