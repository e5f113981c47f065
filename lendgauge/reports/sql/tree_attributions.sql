-- Shapley values by their definition. The game is a sum over leaves, and a leaf's players are the features on its path.
WITH steps AS (
    SELECT leaf.node_id AS leaf, leaf.leaf_value, leaf.tree_id, parent.node_number, parent.feature,
           step.node_number AS towards, step.cover / parent.cover AS share,
           1 << (dense_rank() OVER (PARTITION BY leaf.node_id ORDER BY parent.feature) - 1) AS player
    FROM (SELECT *, unnest(range(31)) AS up FROM tree_nodes WHERE is_leaf) leaf
    JOIN tree_nodes step ON step.tree_id = leaf.tree_id AND step.node_number = leaf.node_number >> up
    JOIN tree_nodes parent ON parent.tree_id = leaf.tree_id AND parent.node_number = step.node_number // 2
), players AS (
    SELECT leaf, leaf_value, feature, player, product(share) AS share, count(*) OVER (PARTITION BY leaf)::INT AS d
    FROM steps GROUP BY leaf, leaf_value, feature, player
), worths AS (
    -- `strays` are the players at whose splits a record leaves the path.
    SELECT leaf, strays, coalition, bit_count(coalition)::INT AS size,
           leaf_value * product(if(coalition & player > 0, (strays & player = 0)::INT, share)) AS worth
    FROM players, range(1 << d) s(strays), range(1 << d) c(coalition) GROUP BY leaf, leaf_value, strays, coalition
), payouts AS (
    SELECT leaf, strays, feature,
           sum(worth * if(coalition & player > 0, gamma(greatest(size, 1)) * gamma(d - size + 1),
                          -gamma(size + 1) * gamma(greatest(d - size, 1))) / gamma(d + 1)) AS payout
    FROM worths JOIN players USING (leaf) GROUP BY ALL
), records AS (
    SELECT row_id, leaf, bit_or(if(child = towards, 0, player)) AS strays
    FROM split_decisions JOIN steps USING (tree_id, node_number) WHERE scenario = '' AND split = 'test' GROUP BY ALL
)
SELECT row_id, feature, sum(payout) AS contribution, (
           SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
           FROM tree_nodes leaf JOIN tree_nodes root USING (tree_id) WHERE leaf.is_leaf AND root.node_number = 1
       ) AS base_value
FROM records JOIN payouts USING (leaf, strays) GROUP BY row_id, feature
