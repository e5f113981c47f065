WITH grid AS (SELECT * FROM threshold_grid WHERE split = 'validation'),
candidates AS (
    SELECT 'default_threshold_0_50' AS objective, [0::DOUBLE] AS merit, * FROM grid WHERE threshold_millis = 500
    UNION ALL SELECT 'maximum_f1', [-f1, business_cost], * FROM grid
    UNION ALL SELECT 'maximum_mcc', [-mcc, business_cost], * FROM grid
    UNION ALL SELECT 'maximum_balanced_accuracy', [-balanced_accuracy, business_cost], * FROM grid
    UNION ALL SELECT 'minimum_business_cost', [business_cost, review_rate], * FROM grid
    UNION ALL SELECT 'minimum_cost_review_rate_le_' || pct || 'pct', [business_cost, review_rate], grid.*
              FROM grid, unnest([25, 30, 35, 40]) caps(pct) WHERE review_rate <= pct / 100
    UNION ALL SELECT 'minimum_cost_recall_ge_' || pct || 'pct', [business_cost, review_rate], grid.*
              FROM grid, unnest([60, 70, 75]) floors(pct) WHERE recall >= pct / 100
), picks AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY model_name, objective ORDER BY merit, threshold_millis) = 1
)
SELECT v.model_name, objective, v.threshold_millis, v.recall, v."precision", v.review_rate, v.business_cost,
       t.recall AS test_recall, t.business_cost AS test_business_cost,
       objective = if(bool_or(objective = 'minimum_cost_review_rate_le_30pct') OVER (PARTITION BY v.model_name),
                      'minimum_cost_review_rate_le_30pct', 'minimum_business_cost') AS recommended
FROM picks v
LEFT JOIN threshold_grid t ON t.split = 'test' AND t.model_name = v.model_name AND t.threshold_millis = v.threshold_millis
