WITH splits AS (
    SELECT coalesce(split, 'Missing') AS split, count(*) AS row_count,
           100 * count(*) / sum(count(*)) OVER () AS row_share_pct, count(*) FILTER (defaulter = 1) AS default_count,
           100 * default_count / nullif(count(*) FILTER (defaulter IN (0, 1)), 0) AS default_rate_pct
    FROM loan_book GROUP BY 1
), gaps AS (
    SELECT *, default_rate_pct - max(default_rate_pct) FILTER (split = 'train') OVER () AS gap_pct_points FROM splits
)
SELECT *, CASE WHEN abs(gap_pct_points) <= 0.25 THEN 'stable' WHEN abs(gap_pct_points) <= 1 THEN 'review'
               ELSE 'escalate' END AS stability_status
FROM gaps
