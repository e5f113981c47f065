WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS average_rank,
           avg(defaulter) OVER (PARTITION BY model_name, split ORDER BY score DESC) AS precision_so_far
    FROM usable_scores WINDOW rising AS (PARTITION BY model_name, split ORDER BY score)
), figures AS (
    SELECT model_name, split, count(*) AS row_count, sum(defaulter)::BIGINT AS default_count,
           (avg(average_rank) FILTER (defaulter = 1) - (default_count + 1) / 2) / nullif(row_count - default_count, 0)
               AS roc_auc,
           coalesce(avg(precision_so_far) FILTER (defaulter = 1), 0) AS pr_auc,
           avg((score - defaulter) ** 2) AS brier_score
    FROM ranked GROUP BY model_name, split
)
SELECT figures.*,
       if(split = 'validation', row_number() OVER (
           PARTITION BY split
           ORDER BY round(pr_auc, 12) DESC, round(roc_auc, 12) DESC NULLS LAST, balanced_accuracy DESC, mcc DESC, model_name
       ), NULL)::INT AS selection_rank
FROM figures JOIN classification_metrics USING (model_name, split)
