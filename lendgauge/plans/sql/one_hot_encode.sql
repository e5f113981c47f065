WITH slots AS (
    SELECT row_ids, (dense_rank() OVER (ORDER BY place, if(train_rows >= 50, level, NULL) NULLS LAST) - 1)::INT AS slot
    FROM training_levels WHERE train_rows > 0
)
SELECT row_id, (SELECT count(DISTINCT slot) FROM slots)::INT AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots
FROM loan_book LEFT JOIN (SELECT unnest(row_ids) AS row_id, slot FROM slots) USING (row_id)
GROUP BY row_id
