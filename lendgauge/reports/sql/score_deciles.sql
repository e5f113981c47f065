WITH cuts AS (
    SELECT model_name,
           list_distinct([cut FOR cut IN [
               x[last * k // 10 + 1] + (x[last * k // 10 + 2] - x[last * k // 10 + 1]) * (last * k % 10 / 10)
               FOR k IN range(1, 10)] IF cut > x[1] AND cut < x[-1]]) AS cuts
    FROM (
        SELECT model_name, list(score ORDER BY score) AS x, count(*) - 1 AS last
        FROM usable_scores WHERE split = 'test' GROUP BY model_name
    )
)
SELECT model_name, (1 + len([cut FOR cut IN cuts IF cut < score]))::INT AS score_band, count(*) AS row_count,
       avg(score) AS average_score, min(score) AS min_score, max(score) AS max_score,
       avg(defaulter) AS observed_default_rate, avg((score >= 0.56)::INT) AS review_rate
FROM usable_scores JOIN cuts USING (model_name) WHERE split = 'test' GROUP BY 1, 2
