-- The drift of each feature in each held-out split and in each month.
WITH sides AS (
    SELECT feature, side, count(*) AS row_count, feature_type,
           100 * count(*) FILTER (is_null) / count(*) AS comparison_missing_pct
    FROM (SELECT *, unnest(sides) AS side FROM drift_buckets) WHERE side IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT feature, 100 * count(*) FILTER (is_null) / count(*) AS reference_missing_pct
    FROM drift_buckets WHERE split = 'train' GROUP BY ALL
), indexes AS (
    SELECT feature, side, sum(psi_contribution) AS psi FROM drift_bins GROUP BY ALL
)
SELECT feature, side, row_count, feature_type, psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate_shift' WHEN psi >= 0.25 THEN 'material_shift'
            ELSE 'not_available' END AS severity,
       reference_missing_pct, comparison_missing_pct,
       CASE WHEN psi >= 0.25 THEN 'escalate' WHEN psi >= 0.1 THEN 'monitor_closely'
            WHEN abs(reference_missing_pct - comparison_missing_pct) >= 5 THEN 'investigate_missingness'
            ELSE 'none' END AS recommended_action
FROM sides JOIN baselines USING (feature) LEFT JOIN indexes USING (feature, side)
