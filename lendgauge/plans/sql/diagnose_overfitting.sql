-- A record reaches the leaf whose ancestors it all goes to.
WITH choices AS (
    SELECT row_id, tree_id, list(child) AS taken FROM split_decisions WHERE scenario = '' GROUP BY ALL
), stages AS (
    SELECT split, defaulter, dense_rank() OVER (ORDER BY leaf.tree_id)::INT AS tree_count,
           sum(leaf_value) OVER (PARTITION BY book.row_id ORDER BY leaf.tree_id) AS margin
    FROM loan_book book JOIN tree_nodes leaf ON is_leaf
    LEFT JOIN choices ON choices.row_id = book.row_id AND choices.tree_id = leaf.tree_id
    WHERE split IN ('train', 'validation', 'test') AND defaulter IN (0, 1)
      AND list_has_all(coalesce(taken, []), [node_number >> up FOR up IN range(31) IF node_number >> up > 1])
), ranked AS (
    SELECT *, 1 / (1 + exp(-margin)) AS score, (rank() OVER rising + count(*) OVER rising) / 2 AS average_rank,
           avg(defaulter) OVER (PARTITION BY split, tree_count ORDER BY margin DESC) AS precision_so_far
    FROM stages WINDOW rising AS (PARTITION BY split, tree_count ORDER BY margin)
), figures AS (
    SELECT split, tree_count, count(*) AS row_count,
           (avg(average_rank) FILTER (defaulter = 1) - (sum(defaulter) + 1) / 2) / nullif(sum(1 - defaulter), 0) AS roc_auc,
           coalesce(avg(precision_so_far) FILTER (defaulter = 1), 0) AS pr_auc, avg((score - defaulter) ** 2) AS brier_score,
           avg(-ln(if(defaulter = 1, score, 1 - score))) AS log_loss
    FROM ranked GROUP BY split, tree_count
)
SELECT *, tree_count IS NOT DISTINCT FROM (
    SELECT tree_count FROM figures WHERE split = 'validation' ORDER BY round(pr_auc, 12) DESC, tree_count LIMIT 1
) AS is_best
FROM figures
