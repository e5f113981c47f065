-- A record reaches the leaf whose ancestors it all goes to. Sets of nodes are bit masks, for trees up to five splits deep.
WITH leaves AS (
    SELECT tree_id, leaf_value,
           list_sum([1::UBIGINT << (node_number >> up)::UBIGINT FOR up IN range(5) IF node_number >> up > 1])::UBIGINT
               AS path
    FROM tree_nodes WHERE is_leaf
), choices AS (
    SELECT row_id, scenario, tree_id, bit_or(1::UBIGINT << child::UBIGINT) AS taken FROM split_decisions GROUP BY ALL
)
SELECT row_id, scenario, sum(leaf_value) + (SELECT coalesce(sum(leaf_value), 0) FROM leaves WHERE path IS NULL) AS margin
FROM choices JOIN leaves USING (tree_id) WHERE taken & path = path GROUP BY row_id, scenario
