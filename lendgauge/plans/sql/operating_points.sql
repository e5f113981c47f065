-- Each model's chosen threshold and rank, under every review policy and under every pair of costs.
WITH scenarios(scenario, review_rate_cap, min_recall, false_negative_cost, false_positive_cost) AS (
    VALUES ('capacity_constrained', 0.25, 0.55, 5000, 500), ('balanced_operating_policy', 0.30, 0.60, 5000, 500),
           ('risk_capture_policy', 0.35, 0.65, 5000, 500), ('high_recall_policy', 0.40, 0.70, 5000, 500)
    UNION ALL
    SELECT 'fn_' || missed || '_fp_' || reviewed, 0.30, 0.60, missed, reviewed
    FROM unnest([2500, 5000, 7500, 10000]) m(missed), unnest([250, 500, 1000]) r(reviewed)
), capped AS (
    SELECT * EXCLUDE (business_cost), threshold_millis / 1000 AS threshold,
           (false_negative_cost * false_negative + false_positive_cost * false_positive)::DOUBLE AS business_cost,
           NOT bool_or(review_rate <= review_rate_cap) OVER (PARTITION BY scenario, model_name) AS cap_relaxed
    FROM threshold_grid, scenarios WHERE split = 'validation'
    QUALIFY cap_relaxed OR review_rate <= review_rate_cap
), floored AS (
    SELECT *, NOT bool_or(recall >= min_recall) OVER (PARTITION BY scenario, model_name) AS floor_relaxed
    FROM capped QUALIFY floor_relaxed OR recall >= min_recall
), cheapest AS (
    SELECT * FROM floored
    QUALIFY row_number() OVER (
        PARTITION BY scenario, model_name ORDER BY business_cost, review_rate, false_negative, threshold) = 1
)
SELECT *, row_number() OVER (
           PARTITION BY scenario ORDER BY business_cost, recall DESC, "precision" DESC, review_rate, model_name
       )::INT AS operational_rank
FROM cheapest
