WITH cuts AS (
    SELECT model_name,
           list_distinct([cut FOR cut IN [
               x[last * k // q + 1] + (x[last * k // q + 2] - x[last * k // q + 1]) * (last * k % q / q)
               FOR k IN range(1, q)] IF cut > x[1] AND cut < x[-1]]) AS cuts
    FROM (
        SELECT model_name, list(score ORDER BY score) AS x, count(*) - 1 AS last, least(count(DISTINCT score), 10) AS q
        FROM distinct_scores WHERE split = 'test' GROUP BY model_name
    ) WHERE q >= 2
), members AS (
    SELECT model_name, split, score_month, bucket, (bucket = len([cut FOR cut IN cuts IF cut < score]))::INT AS inside
    FROM distinct_scores JOIN cuts USING (model_name), range(10) buckets(bucket)
), indexes AS (
    SELECT model_name, score_month, sum((c - r) * ln(c / r)) AS psi
    FROM (SELECT model_name, score_month, bucket, greatest(avg(inside), 1e-6) AS c FROM members GROUP BY ALL)
    JOIN (SELECT model_name, bucket, greatest(avg(inside), 1e-6) AS r FROM members WHERE split = 'test' GROUP BY ALL)
        USING (model_name, bucket)
    GROUP BY ALL
)
SELECT model_name, score_month, count(*) AS score_count, avg(score) AS average_score,
       avg((score >= 0.56)::INT) AS review_rate, psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate_shift' WHEN psi >= 0.25 THEN 'material_shift'
            ELSE 'not_available' END AS severity
FROM distinct_scores LEFT JOIN indexes USING (model_name, score_month)
WHERE score_month IS NOT NULL GROUP BY model_name, score_month, psi
