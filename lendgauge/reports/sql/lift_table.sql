WITH ranked AS (
    SELECT *, greatest(ceil(10 * (row_number() OVER (PARTITION BY model_name ORDER BY score DESC, score_id) - 1)
                            / greatest(count(*) OVER (PARTITION BY model_name) - 1, 1)), 1)::INT AS risk_decile
    FROM usable_scores WHERE split = 'validation'
), deciles AS (
    SELECT model_name, risk_decile, count(*) AS row_count, sum(defaulter)::BIGINT AS default_count,
           avg(score) AS avg_score, min(score) AS min_score, max(score) AS max_score, avg(defaulter) AS default_rate
    FROM ranked GROUP BY ALL
)
SELECT *, default_rate * sum(row_count) OVER whole / nullif(sum(default_count) OVER whole, 0) AS lift,
       sum(default_count) OVER so_far / nullif(sum(default_count) OVER whole, 0) AS cumulative_default_capture,
       sum(row_count) OVER so_far / sum(row_count) OVER whole AS cumulative_review_rate
FROM deciles WINDOW whole AS (PARTITION BY model_name), so_far AS (PARTITION BY model_name ORDER BY risk_decile)
