-- Each bucket's part in the PSI of each held-out split and of each month.
WITH actual AS (
    SELECT feature, feature_type, side, bucket, count(*) AS n
    FROM (SELECT *, unnest(sides) AS side FROM drift_buckets) WHERE bucket IS NOT NULL AND side IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT * FROM (SELECT feature, bucket, count(*) AS n FROM drift_buckets WHERE split = 'train' GROUP BY ALL)
    JOIN (SELECT DISTINCT feature, feature_type, side FROM actual) USING (feature) WHERE bucket IS NOT NULL
), shares AS (
    SELECT feature, feature_type, side, bucket,
           coalesce(expected.n, 0) AS reference_count, coalesce(actual.n, 0) AS comparison_count,
           greatest(reference_count / sum(expected.n) OVER (PARTITION BY feature, side), 1e-6) AS r,
           greatest(comparison_count / sum(actual.n) OVER (PARTITION BY feature, side), 1e-6) AS c
    FROM expected FULL JOIN actual USING (feature, feature_type, side, bucket)
)
SELECT * EXCLUDE (r, c), (c - r) * ln(c / r) AS psi_contribution FROM shares
