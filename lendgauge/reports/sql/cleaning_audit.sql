WITH records AS (
    SELECT stage, id, label, list(value ORDER BY column_name) AS cells,
           list(value ORDER BY column_name) FILTER (column_name IN ('user_id', 'record_sequence')) AS record_key
    FROM book_cells WHERE origin = 'record' GROUP BY ALL
)
SELECT stage, count(*) AS row_count, sum(len(cells) - list_count(cells))::BIGINT AS missing_cells,
       count(*) - count(DISTINCT cells) AS full_duplicate_rows,
       count(*) - count(DISTINCT record_key) AS record_key_duplicate_count,
       avg(label) FILTER (label IN (0, 1)) AS default_rate
FROM records GROUP BY stage
