WITH picks AS (
    SELECT model_name, objective, threshold_millis, s.review_rate <= 0.30 AS meets_policy,
           s.recall, s."precision", s.review_rate, s.business_cost
    FROM threshold_shortlist s JOIN threshold_grid USING (model_name, threshold_millis) WHERE split = 'validation'
    QUALIFY row_number() OVER (
        PARTITION BY model_name
        ORDER BY meets_policy DESC, s.business_cost, s.recall DESC, s."precision" DESC, mcc DESC, s.review_rate,
                 threshold_millis, objective) = 1
)
SELECT *, row_number() OVER (ORDER BY business_cost, recall DESC, "precision" DESC, review_rate, model_name)::INT
              AS operational_rank
FROM picks
