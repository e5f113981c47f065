WITH rates AS (
    SELECT feature, coalesce(split, 'Missing') AS split, count(*) AS row_count,
           count(*) - count(value) AS missing_count, 100 * (count(*) - count(value)) / count(*) AS missing_pct
    FROM book_cells JOIN feature_usage_policy ON feature = column_name
    WHERE stage = 'cleaned' AND policy LIKE 'include%' GROUP BY 1, 2
), gaps AS (
    SELECT *, missing_pct - max(missing_pct) FILTER (split = 'train') OVER (PARTITION BY feature) AS gap_pct_points
    FROM rates
)
SELECT *, CASE WHEN abs(gap_pct_points) <= 2 THEN 'stable' WHEN abs(gap_pct_points) <= 5 THEN 'review'
               ELSE 'escalate' END AS stability_status
FROM gaps
